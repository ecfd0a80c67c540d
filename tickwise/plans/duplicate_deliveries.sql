-- Payloads delivered more than once: same key and value bytes, nulls equal.
SELECT decode(key) AS key_text, decode(value) AS value_text, count(*) AS copies,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM topic_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
