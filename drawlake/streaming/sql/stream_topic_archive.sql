SELECT topic, produced_at::DATE AS produced_day, partition_no, count(*) AS messages,
       count(*) - count(msg_value) AS null_values, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_messages
GROUP BY ALL
