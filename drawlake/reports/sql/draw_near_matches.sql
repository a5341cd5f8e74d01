-- Pairs every draw with those of its game that share a number, which only suits small tables.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS draw_no FROM distinct_draws
), balls AS (
    SELECT game_id, draw_no, unnest(mains) AS ball FROM numbered
), matches AS (
    SELECT a.draw_no, count(*) AS common
    FROM balls a JOIN balls b ON a.game_id = b.game_id AND a.ball = b.ball AND a.draw_no <> b.draw_no
    GROUP BY a.draw_no, b.draw_no
    HAVING common >= 3
)
SELECT game_id, draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       count(*) FILTER (common = 5) AS match_5, count(*) FILTER (common = 4) AS match_4,
       count(*) FILTER (common = 3) AS match_3
FROM numbered LEFT JOIN matches USING (draw_no)
GROUP BY ALL
