WITH draws AS (
    SELECT DISTINCT game_id, draw_date,
           [winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6] AS numbers
    FROM storable_messages JOIN publish_runs USING (run_id)
    WHERE topic = 'lottery-topic' AND outcome = 'committed'
      AND length(draw_date) = 10 AND try_cast(draw_date AS DATE)::VARCHAR = draw_date
)
SELECT game_id, ball::INTEGER AS ball, count(*) AS draws
FROM (SELECT game_id, unnest(list_distinct(numbers[1:5])) AS ball FROM draws)
GROUP BY ALL
