SELECT topic, partition_no, msg_offset,
       max(produced_at) OVER (
           PARTITION BY topic, partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS watermark_at,
       coalesce(produced_at < watermark_at, false) AS is_late
FROM topic_messages
