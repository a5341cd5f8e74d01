WITH starts AS (
    SELECT file_id, unnest(regexp_extract(line_text, '^"?([0-9./-]+)"?([,;|\t])', ['day', 'delimiter'])),
           count(*) OVER (PARTITION BY file_id) AS total_lines
    FROM draw_lines
), patterns (preference, date_pattern, form) AS (
    VALUES (1, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}'), (2, 'yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
           (3, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}'), (4, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}')
), best AS (
    SELECT file_id, delimiter, date_pattern, count(*) AS matching_lines
    FROM starts JOIN patterns ON regexp_full_match(day, form)
    WHERE day NOT LIKE '%0000%' AND CASE preference
        WHEN 1 THEN try_strptime(day, '%m/%d/%Y') WHEN 2 THEN try_strptime(day, '%Y-%m-%d')
        WHEN 3 THEN try_strptime(day, '%d/%m/%Y') WHEN 4 THEN try_strptime(day, '%d.%m.%Y') END IS NOT NULL
    GROUP BY file_id, delimiter, date_pattern, preference
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY matching_lines DESC, preference, delimiter) = 1
)
SELECT file_id, delimiter, date_pattern, coalesce(matching_lines, 0) AS matching_lines, total_lines
FROM (SELECT DISTINCT file_id, total_lines FROM starts) LEFT JOIN best USING (file_id)
