SELECT topic, time_bucket(INTERVAL 10 MINUTES, produced_at) AS window_start, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (status = 'undecodable') AS undecodable
FROM decoded_messages
GROUP BY ALL
