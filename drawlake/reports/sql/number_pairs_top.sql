WITH balls AS (
    SELECT game_id, mains, unnest(mains) AS ball FROM distinct_draws
), pairs AS (
    SELECT game_id, ball_a, ball_b, count(*) AS draws
    FROM (SELECT game_id, ball AS ball_a, unnest(mains) AS ball_b FROM balls) WHERE ball_a < ball_b GROUP BY ALL
), singles AS (
    SELECT game_id, ball, count(*) AS holding FROM balls GROUP BY ALL
)
SELECT p.game_id, (row_number() OVER (PARTITION BY p.game_id ORDER BY draws DESC, ball_a, ball_b))::INTEGER AS pair_rank,
       ball_a, ball_b, draws,
       draws * (SELECT count(*) FROM distinct_draws d WHERE d.game_id = p.game_id) / (a.holding * b.holding) AS lift
FROM pairs p
JOIN singles a ON a.game_id = p.game_id AND a.ball = ball_a
JOIN singles b ON b.game_id = p.game_id AND b.ball = ball_b
QUALIFY pair_rank <= 10
