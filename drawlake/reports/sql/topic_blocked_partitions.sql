WITH blocked AS (
    SELECT topic, partition_no, msg_offset AS stable_offset, run_id AS blocking_run_id, started_at AS open_since
    FROM topic_messages JOIN publish_runs USING (run_id)
    WHERE outcome IS NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) = 1
)
SELECT topic, partition_no, stable_offset, blocking_run_id, open_since, count(*) AS waiting_messages,
       max(produced_at) > open_since + INTERVAL 600 SECOND AS timed_out
FROM topic_messages JOIN blocked USING (topic, partition_no)
WHERE msg_offset >= stable_offset
GROUP BY topic, partition_no, stable_offset, blocking_run_id, open_since
