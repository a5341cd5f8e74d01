WITH subsets AS (
    SELECT list_filter(mains, lambda ball, place: (mask >> (place - 1)) & 1 = 1) AS balls
    FROM (SELECT mains, unnest(range(1, 32)) AS mask FROM distinct_draws)
)
SELECT array_to_string(balls, ',') AS number_set, len(balls)::INTEGER AS set_size, count(*) AS draws
FROM subsets
GROUP BY balls
HAVING draws >= 5 AND draws * 2000 >= (SELECT count(*) FROM distinct_draws)
