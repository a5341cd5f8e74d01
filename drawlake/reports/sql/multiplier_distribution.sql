SELECT game_id, year(draw_day)::INTEGER AS draw_year, multiplier, count(*) AS results,
       count(*) / sum(count(*)) OVER (PARTITION BY game_id, draw_year) AS year_share
FROM (SELECT DISTINCT * EXCLUDE (source_line_number, loaded_at) FROM dated_rows WHERE draw_day IS NOT NULL)
GROUP BY game_id, draw_year, multiplier
