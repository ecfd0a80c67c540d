-- Each series' last row (greatest time, then greatest price) with its trailing means.
WITH src AS (
  SELECT venue, symbol, high_price, low_price, regexp_replace(open_time, '^\s+|\s+$', '', 'g') AS t FROM candles
), parsed AS (
  SELECT venue, symbol,
         CAST(epoch(try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS time,
         (high_price + low_price) / 2 AS price
  FROM src WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY time DESC, price DESC NULLS LAST) AS rn
  FROM parsed WHERE time IS NOT NULL
)
SELECT venue, symbol,
       max(time) FILTER (WHERE rn = 1) AS time,
       max(price) FILTER (WHERE rn = 1) AS price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) FILTER (WHERE rn <= 100) AS DOUBLE) / nullif(count(price) FILTER (WHERE rn <= 100), 0) AS avg_of_last_100_price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) FILTER (WHERE rn <= 1000) AS DOUBLE) / nullif(count(price) FILTER (WHERE rn <= 1000), 0) AS avg_of_last_1000_price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) FILTER (WHERE rn <= 10000) AS DOUBLE) / nullif(count(price) FILTER (WHERE rn <= 10000), 0) AS avg_of_last_10000_price
FROM ranked GROUP BY venue, symbol
