-- The next 20 times, 60 s apart, after each series' last parsed candle.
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
SELECT venue, symbol, CAST(k AS INTEGER) AS step, max_time + 60 * k AS time
FROM (SELECT venue, symbol, max(time) AS max_time FROM ranked GROUP BY venue, symbol), range(1, 21) AS r(k)
