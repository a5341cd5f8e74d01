WITH marked AS (
    SELECT run_id, produced_at,
           produced_at > lag(produced_at) OVER (PARTITION BY run_id ORDER BY produced_at) + INTERVAL 60 SECONDS AS opens
    FROM topic_messages WHERE run_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY produced_at) AS burst FROM marked
)
SELECT run_id, min(produced_at) AS first_at, max(produced_at) AS last_at, count(*) AS messages
FROM numbered
GROUP BY run_id, burst
