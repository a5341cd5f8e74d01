-- The record in every value that is exactly one datum, as it is or after a schema registry's five bytes.
-- After the date, a datum holds nothing but variable-length integers; `blocks` walks the array among them.
WITH RECURSIVE heads AS (
    SELECT msg_value, lower(hex(msg_value)) AS bytes,
           regexp_extract(bytes, '^(?:[89a-f].)*[0-7].') AS head,
           list_sum(list_transform(regexp_extract_all(head, '..')[1:10],
                    lambda b, i: (('0x' || b)::HUGEINT & 127) << (7 * (i - 1)))) AS zigzag
    FROM (
        SELECT msg_value FROM topic_messages
        UNION
        SELECT unhex(hex(msg_value)[11:]) FROM topic_messages WHERE hex(msg_value) LIKE '00%'
    )
), dated AS (
    SELECT msg_value,
           try(decode(unhex(substr(bytes, length(head) + 1, zigzag::BIGINT)))) AS draw_date,
           substr(bytes, length(head) + 1 + zigzag::BIGINT) AS rest
    FROM heads
    WHERE length(head) <= 20 AND zigzag % 2 = 0 AND zigzag <= length(bytes)
), unsigned AS (
    SELECT msg_value, draw_date,
           list_transform(regexp_extract_all(rest, '(?:[89a-f].)*[0-7].'), lambda varint:
               list_sum(list_transform(regexp_extract_all(varint, '..')[1:10],
                        lambda b, i: (('0x' || b)::HUGEINT & 127) << (7 * (i - 1))))) AS zigzags
    FROM dated
    WHERE draw_date IS NOT NULL AND regexp_full_match(rest, '(?:(?:[89a-f].){0,9}[0-7].)+')
), blocks AS (
    SELECT msg_value, draw_date, []::BIGINT[] AS numbers,
           list_transform(zigzags, lambda z: if(z % 2 = 0, z // 2, -(z + 1) // 2)::BIGINT) AS unread
    FROM unsigned
    WHERE list_max(zigzags) < 4294967296
    UNION ALL
    SELECT msg_value, draw_date,
           numbers || if(unread[1] > 0, unread[2:1 + unread[1]], unread[3:2 - unread[1]]),
           if(unread[1] > 0, unread[2 + unread[1]:], unread[3 - unread[1]:])
    FROM blocks
    WHERE unread[1] <> 0
), datums AS (
    SELECT msg_value, draw_date, numbers::INTEGER[] AS numbers,
           if(unread[2] = 0, unread[3], NULL)::INTEGER AS multiplier, unread[-1]::INTEGER AS source_line_number
    FROM blocks
    WHERE unread[1] = 0 AND ((unread[2] = 0 AND len(unread) = 4) OR (unread[2] = 1 AND len(unread) = 3))
)
SELECT *,
       CASE WHEN len(numbers) < 6 THEN 'too_few_numbers'
            WHEN list_max(numbers[1:6] || [multiplier]) > 32767 OR list_min(numbers[1:6] || [multiplier]) < -32768
                THEN 'smallint_overflow' END AS unstorable_reason
FROM datums
