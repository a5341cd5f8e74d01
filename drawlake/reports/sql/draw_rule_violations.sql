WITH ruled AS (
    SELECT d.*, r.* EXCLUDE (game_id),
           [winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5] AS mains
    FROM dated_rows d ASOF LEFT JOIN game_rules r ON r.game_id = d.game_id AND d.draw_day >= r.valid_from
)
SELECT game_id, draw_date, source_line_number, loaded_at,
       CASE WHEN draw_day IS NULL THEN 'bad_date'
            WHEN valid_from IS NULL THEN 'no_rule'
            WHEN list_count(mains) < 5 OR winning_number_6 IS NULL THEN 'missing_number'
            WHEN list_min(mains) < 1 OR list_max(mains) > main_max THEN 'main_out_of_range'
            WHEN list_unique(mains) < 5 THEN 'main_repeated'
            WHEN winning_number_6 NOT BETWEEN 1 AND bonus_max THEN 'bonus_out_of_range'
            WHEN multiplier IS NOT NULL AND (multiplier_max IS NULL OR multiplier NOT BETWEEN 2 AND multiplier_max)
                THEN 'bad_multiplier'
            WHEN NOT coalesce(list_contains(draw_weekdays, isodow(draw_day)), false) THEN 'off_schedule' END AS reason
FROM ruled
WHERE reason IS NOT NULL
