-- Per series accuracy of published forecasts against realised mid prices.
WITH src AS (
  SELECT *, regexp_replace(open_time, '^\s+|\s+$', '', 'g') AS t,
         regexp_replace(close_time, '^\s+|\s+$', '', 'g') AS ct
  FROM candles
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
              THEN CAST(epoch(try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS time,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract(t, '\.(\d{1,6})', 1), 6, '0'), '000000'), '0') AS BIGINT)) END AS open_ts,
         CASE WHEN regexp_full_match(ct, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
              THEN try_strptime(substr(ct, 1, 10) || ' ' || substr(ct, 12, 8), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract(ct, '\.(\d{1,6})', 1), 6, '0'), '000000'), '0') AS BIGINT)) END AS close_ts
  FROM src
), versions AS (
  SELECT DISTINCT venue, symbol, time, open_ts, open_price, high_price, low_price, close_price, volume,
         close_time, close_ts, quote_asset_volume, taker_buy_asset_volume, taker_buy_quote_volume,
         number_of_trades, privious_close_price, privious_open_price, price, price_change
  FROM parsed WHERE time IS NOT NULL
), minutes AS (
  SELECT venue, symbol, time, count(*) AS n_versions FROM versions GROUP BY venue, symbol, time
), actual AS (
  SELECT v.venue, v.symbol, v.time, (high_price + low_price) / 2 AS actual
  FROM versions v JOIN minutes m ON v.venue = m.venue AND v.symbol = m.symbol AND v.time = m.time
  WHERE m.n_versions = 1 AND high_price IS NOT NULL AND low_price IS NOT NULL
), r AS (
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
SELECT d.venue, d.symbol, count(*) AS matched, sqrt(avg((price - actual) * (price - actual))) AS rmse,
       avg(abs(price - actual)) AS mae, avg(price - actual) AS bias
FROM decoded d JOIN actual a ON a.venue = d.venue AND a.symbol = d.symbol AND a.time = d.time
WHERE d.price IS NOT NULL
GROUP BY d.venue, d.symbol
