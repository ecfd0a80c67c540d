-- Feature table per series: mid price and exact trailing means over 100, 1,000
-- and 10,000 rows, ordered by time then price with nulls first. Sums are taken
-- in decimal so that the mean is exact before the final division.
WITH src AS (
  SELECT venue, symbol, high_price, low_price,
         regexp_replace(open_time, '^\s+|\s+$', '', 'g') AS t
  FROM candles
), parsed AS (
  SELECT venue, symbol,
         CAST(epoch(try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS time,
         (high_price + low_price) / 2 AS price
  FROM src
  WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
)
SELECT venue, symbol, time, price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) OVER w100 AS DOUBLE) / nullif(count(price) OVER w100, 0) AS avg_of_last_100_price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) OVER w1000 AS DOUBLE) / nullif(count(price) OVER w1000, 0) AS avg_of_last_1000_price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) OVER w10000 AS DOUBLE) / nullif(count(price) OVER w10000, 0) AS avg_of_last_10000_price
FROM parsed
WHERE time IS NOT NULL
WINDOW w100 AS (PARTITION BY venue, symbol ORDER BY time, price NULLS FIRST ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       w1000 AS (PARTITION BY venue, symbol ORDER BY time, price NULLS FIRST ROWS BETWEEN 999 PRECEDING AND CURRENT ROW),
       w10000 AS (PARTITION BY venue, symbol ORDER BY time, price NULLS FIRST ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW)
