WITH each_token AS (
    SELECT file_id, byte_offset, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM parsed_lines WHERE is_good
), classified AS (
    SELECT *, regexp_full_match(token, '[0-9]+') AS kept FROM each_token WHERE token <> ''
)
SELECT file_id, byte_offset, (count(*) FILTER (kept))::INTEGER AS kept_count,
       (count(*) FILTER (NOT kept))::INTEGER AS dropped_count,
       arg_min(token, place) FILTER (NOT kept) AS first_dropped,
       coalesce(min(place) FILTER (NOT kept) < list_sort(list(place) FILTER (kept))[6], false) AS shifted
FROM classified
GROUP BY file_id, byte_offset
HAVING dropped_count > 0
