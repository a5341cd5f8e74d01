SELECT topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (missing > 0) AS gaps, coalesce(max(missing), 0) AS largest_gap,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS missing
    FROM topic_messages
)
GROUP BY topic, partition_no
