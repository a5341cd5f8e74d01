WITH RECURSIVE traced AS (
    SELECT run_id, run_id AS root_run_id, 1 AS attempt_no, outcome
    FROM publish_runs WHERE retry_of IS NULL OR retry_of NOT IN (SELECT run_id FROM publish_runs)
    UNION ALL
    SELECT r.run_id, root_run_id, attempt_no + 1, r.outcome FROM traced t JOIN publish_runs r ON r.retry_of = t.run_id
), chains AS (
    SELECT root_run_id, count(*) AS chain_runs, count(*) FILTER (outcome = 'committed') > 0 AS chain_committed
    FROM traced GROUP BY root_run_id
)
SELECT run_id, root_run_id, attempt_no, chain_runs, chain_committed
FROM publish_runs LEFT JOIN traced USING (run_id) LEFT JOIN chains USING (root_run_id)
