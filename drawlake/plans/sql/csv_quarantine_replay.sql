WITH replayed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_field, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
                THEN try_strptime(trim(date_field), '%m/%d/%Y')::DATE
             WHEN regexp_full_match(date_field, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                THEN try_cast(trim(date_field) AS DATE) END::VARCHAR AS draw_date)
    FROM parsed_lines
    WHERE is_data AND reason IS NOT NULL AND date_field NOT LIKE '%0000%'
)
SELECT file_id, draw_date,
       numbers[1]::SMALLINT AS winning_number_1, numbers[2]::SMALLINT AS winning_number_2,
       numbers[3]::SMALLINT AS winning_number_3, numbers[4]::SMALLINT AS winning_number_4,
       numbers[5]::SMALLINT AS winning_number_5, numbers[6]::SMALLINT AS winning_number_6,
       multiplier::SMALLINT AS multiplier, source_line_number
FROM replayed
WHERE draw_date IS NOT NULL AND list_count(numbers) = len(numbers) AND len(numbers) >= 6
  AND list_max(numbers[1:6]) <= 32767
