-- Every draw once, with its main numbers in ascending order.
SELECT DISTINCT game_id, draw_date, draw_day,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       list_sort([winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5])::INTEGER[] AS mains
FROM dated_rows
WHERE draw_day IS NOT NULL AND winning_number_6 IS NOT NULL AND list_unique(mains) = 5
