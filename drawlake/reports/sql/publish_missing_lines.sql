WITH delivered AS (
    SELECT DISTINCT run_id, source_line_number AS line
    FROM decoded_messages JOIN publish_runs USING (run_id)
    WHERE outcome = 'committed' AND source_line_number >= 2
)
SELECT run_id, lag(line, 1, 1) OVER (PARTITION BY run_id ORDER BY line) + 1 AS first_missing, line - 1 AS last_missing
FROM delivered
QUALIFY first_missing <= last_missing
