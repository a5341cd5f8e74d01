WITH RECURSIVE spokes AS (
    SELECT DISTINCT file_id, min(file_id) OVER (
        PARTITION BY draw_date,
           winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6) AS other
    FROM storable_lines
), links AS (
    SELECT file_id, other FROM spokes UNION SELECT other, file_id FROM spokes
), reached AS (
    SELECT file_id, file_id AS origin FROM draw_lines
    UNION
    SELECT other, origin FROM reached JOIN links USING (file_id) WHERE origin < other
)
SELECT file_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_files
FROM (SELECT file_id, min(origin) AS family_id FROM reached GROUP BY file_id)
