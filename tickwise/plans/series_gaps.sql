-- Runs of missing minutes between each series' first and last minute.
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
, minutes AS (SELECT DISTINCT venue, symbol, CAST(floor(time / 60) * 60 AS BIGINT) AS minute FROM ranked),
nexts AS (SELECT *, lead(minute) OVER (PARTITION BY venue, symbol ORDER BY minute) AS nxt FROM minutes)
SELECT venue, symbol, minute + 60 AS gap_start, CAST((nxt - minute) / 60 - 1 AS BIGINT) AS missing_minutes
FROM nexts WHERE nxt - minute > 60
