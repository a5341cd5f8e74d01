-- Every delay that the estimated quantiles are taken over.
SELECT topic, (epoch_us(ended_at) - epoch_us(produced_at)) / 1e6 AS delay
FROM topic_messages JOIN publish_runs USING (run_id)
WHERE outcome = 'committed' AND ended_at IS NOT NULL
