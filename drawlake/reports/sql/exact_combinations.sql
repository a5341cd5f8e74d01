-- The true figures behind the estimated numbers of different sets.
SELECT coalesce(draw_year, 'all') AS period, count(*) AS row_count, count(DISTINCT mains) AS combinations
FROM (
    SELECT draw_date[1:4] AS draw_year,
           list_sort([winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5]) AS mains
    FROM dated_rows
    WHERE draw_day IS NOT NULL AND winning_number_6 IS NOT NULL AND list_unique(mains) = 5
)
GROUP BY ROLLUP (draw_year)
