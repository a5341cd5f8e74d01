WITH ranked AS (
    SELECT loaded_at, row_number() OVER (
        PARTITION BY game_id, draw_date, multiplier,
           winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6
        ORDER BY loaded_at) AS copy_no
    FROM stored_draws
)
SELECT loaded_at::DATE AS load_day, count(DISTINCT loaded_at) AS commits, count(*) AS rows_added,
       count(*) FILTER (copy_no = 1) AS new_results, (sum(count(*)) OVER (ORDER BY load_day))::BIGINT AS total_rows
FROM ranked
GROUP BY load_day
