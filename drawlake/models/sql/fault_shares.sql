SELECT file_id, avg((draw_day IS NULL)::INTEGER) AS bad_date_share,
       avg((len(numbers) IS DISTINCT FROM 6)::INTEGER) AS bad_numbers_share,
       avg((multiplier IS NULL)::INTEGER) AS null_multiplier_share
FROM parsed_lines WHERE is_data
GROUP BY file_id
