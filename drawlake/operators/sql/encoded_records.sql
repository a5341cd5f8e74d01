-- The datum, in hex, of every good line (with its file_id) and every complete record (with its record_id).
WITH complete AS (
    SELECT 'line' AS source, file_id AS id, draw_date, numbers, multiplier, source_line_number
    FROM parsed_lines WHERE is_good
    UNION ALL
    SELECT 'record', record_id, draw_date, winning_numbers, multiplier, source_line_number
    FROM draw_records
    WHERE draw_date IS NOT NULL AND source_line_number IS NOT NULL
      AND list_count(winning_numbers) = len(winning_numbers)
), integers AS (
    SELECT *,
           [strlen(draw_date)] || if(len(numbers) > 0, [len(numbers)], []) || numbers || [0]
               || if(multiplier IS NULL, [1], [0, multiplier]) || [source_line_number] AS signed,
           list_transform(signed, lambda n: if(n >= 0, 2 * n, -2 * n - 1)) AS zigzags,
           list_transform(zigzags, lambda z: array_to_string(
               [printf('%02x', ((z >> shift) & 127) + if(z >> shift > 127, 128, 0))
                FOR shift IN [0, 7, 14, 21, 28] IF shift = 0 OR z >> shift > 0], '')) AS varints
    FROM complete
)
SELECT source, id, source_line_number,
       varints[1] || lower(hex(encode(draw_date))) || array_to_string(varints[2:], '') AS value_hex
FROM integers
