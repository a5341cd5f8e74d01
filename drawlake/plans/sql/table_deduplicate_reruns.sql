SELECT *, count(*) OVER same_result AS copies
FROM stored_draws
WINDOW same_result AS (
    PARTITION BY game_id, draw_date, multiplier,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6)
QUALIFY row_number() OVER (same_result ORDER BY loaded_at, source_line_number NULLS LAST) = 1
