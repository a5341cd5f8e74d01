SELECT array_to_string(mains, ',') AS main_numbers, winning_number_6::INTEGER AS bonus,
       count(DISTINCT (game_id, draw_date)) AS occasions, count(DISTINCT game_id) AS games,
       min(draw_date) AS first_date, max(draw_date) AS last_date
FROM distinct_draws
GROUP BY ALL
HAVING occasions >= 2
