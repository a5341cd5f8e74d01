-- Every uploaded line with its fields, its kind, its numbers and why it can't be stored.
WITH split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,])*)', 1),
               lambda raw: nullif(regexp_replace(raw, '^"([^"]*)"$', '\1'), '')
           ) AS fields
    FROM draw_lines
), named AS (
    SELECT file_id, byte_offset, line_text, len(fields) AS field_count,
           fields[1] AS date_field, fields[2] AS numbers_field, fields[3] AS multiplier_field,
           regexp_full_match(line_text, '[ \t]*') AS is_blank,
           coalesce(date_field = 'Draw Date', false) AS is_header,
           NOT is_blank AND NOT is_header AND date_field IS NOT NULL AS is_data
    FROM split
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_field, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date_field NOT LIKE '%0000'
                THEN try_strptime(date_field, '%m/%d/%Y')::DATE END AS draw_day,
           string_split(regexp_replace(numbers_field, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), ' ') AS tokens,
           list_filter(tokens, lambda token: regexp_full_match(token, '[0-9]+')) AS kept_tokens,
           list_transform(kept_tokens, lambda token: try_cast(token AS INTEGER)) AS numbers,
           CASE WHEN regexp_full_match(multiplier_field, '[+-]?[0-9]+')
                THEN try_cast(multiplier_field AS SMALLINT) END AS multiplier
    FROM named
)
SELECT *,
       draw_day::VARCHAR AS draw_date,
       CASE WHEN is_data THEN (count_if(is_data) OVER in_file + 1)::INTEGER END AS source_line_number,
       row_number() OVER in_file AS physical_line,
       CASE WHEN draw_day IS NULL THEN 'bad_date'
            WHEN numbers IS NULL THEN 'no_numbers'
            WHEN list_count(numbers) < len(numbers) THEN 'int_overflow'
            WHEN len(numbers) < 6 THEN 'too_few_numbers'
            WHEN list_max(numbers[1:6]) > 32767 THEN 'smallint_overflow' END AS reason,
       draw_day IS NOT NULL AND coalesce(list_count(numbers) = len(numbers), false) AS is_good
FROM typed
WINDOW in_file AS (PARTITION BY file_id ORDER BY byte_offset)
