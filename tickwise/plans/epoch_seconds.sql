-- Every candle with its open time text and whole epoch seconds (null when the
-- trimmed text is not YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}][Z] naming a real time).
WITH src AS (
  SELECT venue, symbol, open_time, regexp_replace(open_time, '^\s+|\s+$', '', 'g') AS t FROM candles
)
SELECT venue, symbol, open_time,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN CAST(epoch(try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS time
FROM src
