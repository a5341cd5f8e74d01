SELECT 'scanned' AS stage, count(*) AS row_count, count(*) - count(multiplier) AS null_multipliers
FROM parsed_lines WHERE NOT is_blank
UNION ALL
SELECT 'filtered', count(*), count(*) - count(multiplier) FROM parsed_lines WHERE is_data
UNION ALL
SELECT 'normalized', count(*), count(*) - count(multiplier) FROM parsed_lines WHERE is_good
UNION ALL
SELECT 'stored', count(*), count(*) - count(multiplier) FROM storable_lines
