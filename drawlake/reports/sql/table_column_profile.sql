SELECT column_name, unnest(profile)
FROM (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(* EXCLUDE (game_id, loaded_at))),
        distinct_count: count(DISTINCT COLUMNS(* EXCLUDE (game_id, loaded_at))),
        min_value: min(COLUMNS(* EXCLUDE (game_id, loaded_at)))::VARCHAR,
        max_value: max(COLUMNS(* EXCLUDE (game_id, loaded_at)))::VARCHAR
    }
    FROM stored_draws
) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
