-- Every topic record decoded into the payload fields; undecodable ones keep raw.
WITH r AS (
  SELECT topic, partition, "offset", timestamp, decode(value) AS raw FROM topic_messages
), j AS (
  SELECT *, CASE WHEN json_valid(regexp_replace(raw, '^\s+|\s+$', '', 'g'))
                  AND json_type(regexp_replace(raw, '^\s+|\s+$', '', 'g')) = 'OBJECT'
                 THEN regexp_replace(raw, '^\s+|\s+$', '', 'g') END AS t
  FROM r
), d AS (
  SELECT topic, partition, "offset", timestamp, raw, t,
         CASE WHEN json_type(t, '$.venue') = 'VARCHAR' THEN json_extract_string(t, '$.venue') END AS venue,
         CASE WHEN json_type(t, '$.symbol') = 'VARCHAR' THEN json_extract_string(t, '$.symbol') END AS symbol,
         CASE WHEN json_type(t, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.time') AS DOUBLE) WHEN json_type(t, '$.time') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.time'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(json_extract_string(t, '$.time')) AS DOUBLE) END AS time_d,
         CASE WHEN json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.price') AS DOUBLE) WHEN json_type(t, '$.price') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.price'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(json_extract_string(t, '$.price')) AS DOUBLE) END AS price,
         CASE WHEN json_type(t, '$.avg_of_last_100_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.avg_of_last_100_price') AS DOUBLE) WHEN json_type(t, '$.avg_of_last_100_price') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.avg_of_last_100_price'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(json_extract_string(t, '$.avg_of_last_100_price')) AS DOUBLE) END AS avg_of_last_100_price,
         CASE WHEN json_type(t, '$.avg_of_last_1000_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.avg_of_last_1000_price') AS DOUBLE) WHEN json_type(t, '$.avg_of_last_1000_price') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.avg_of_last_1000_price'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(json_extract_string(t, '$.avg_of_last_1000_price')) AS DOUBLE) END AS avg_of_last_1000_price,
         CASE WHEN json_type(t, '$.avg_of_last_10000_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.avg_of_last_10000_price') AS DOUBLE) WHEN json_type(t, '$.avg_of_last_10000_price') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.avg_of_last_10000_price'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(json_extract_string(t, '$.avg_of_last_10000_price')) AS DOUBLE) END AS avg_of_last_10000_price
  FROM j
), decoded AS (
  SELECT topic, partition, "offset", timestamp, raw, t, venue, symbol,
         CASE WHEN time_d = floor(time_d) AND abs(time_d) < 9.2e18 THEN CAST(time_d AS BIGINT) END AS time,
         price, avg_of_last_100_price, avg_of_last_1000_price, avg_of_last_10000_price
  FROM d
)
SELECT topic, partition, "offset", venue, symbol, time, price, avg_of_last_100_price, avg_of_last_1000_price, avg_of_last_10000_price, raw FROM decoded
