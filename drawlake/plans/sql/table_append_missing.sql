SELECT * FROM storable_records r
WHERE NOT EXISTS (
    SELECT 1 FROM stored_draws s
    WHERE s.game_id = r.game_id AND s.draw_date = r.draw_date AND s.multiplier IS NOT DISTINCT FROM r.multiplier
      AND s.winning_number_1 = r.winning_number_1 AND s.winning_number_2 = r.winning_number_2
      AND s.winning_number_3 = r.winning_number_3 AND s.winning_number_4 = r.winning_number_4
      AND s.winning_number_5 = r.winning_number_5 AND s.winning_number_6 = r.winning_number_6
)
QUALIFY record_id = min(record_id) OVER (
    PARTITION BY game_id, draw_date, multiplier,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6)
