WITH results AS (
    SELECT DISTINCT game_id, draw_day, multiplier,
           [winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6] AS numbers
    FROM dated_rows
    WHERE draw_day IS NOT NULL AND list_count(numbers) = 6 AND list_min(numbers) >= 0
)
SELECT game_id,
       1 + row_number() OVER (PARTITION BY game_id ORDER BY draw_day DESC, numbers, multiplier NULLS LAST) AS line_no,
       printf('%02d/%02d/%04d,', month(draw_day), day(draw_day), year(draw_day))
           || array_to_string([printf('%02d', n) FOR n IN numbers], ' ')
           || ',' || coalesce(multiplier::VARCHAR, '') AS line_text
FROM results
UNION ALL
SELECT DISTINCT game_id, 1, 'Draw Date,Winning Numbers,Multiplier' FROM results
