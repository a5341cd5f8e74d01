-- Every message with its record, if its value is exactly one datum, and why it can't be stored.
SELECT *,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN numbers IS NULL THEN 'undecodable' ELSE 'ok' END AS status,
       CASE WHEN status <> 'ok' THEN status ELSE unstorable_reason END AS reason
FROM topic_messages LEFT JOIN decoded_values USING (msg_value)
