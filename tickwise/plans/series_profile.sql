-- Per series profile: rows, bad times, repeats, conflicting minutes, span, null and swapped prices.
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
)
, groups AS (
  SELECT venue, symbol, count(*) - 1 AS extra
  FROM parsed
  GROUP BY venue, symbol, open_ts, open_price, high_price, low_price, close_price, volume, close_time,
           quote_asset_volume, taker_buy_asset_volume, taker_buy_quote_volume, number_of_trades,
           privious_close_price, privious_open_price, price, price_change
)
SELECT p.venue, p.symbol, count(*) AS rows,
       count(*) FILTER (WHERE time IS NULL) AS bad_time,
       (SELECT CAST(coalesce(sum(extra), 0) AS BIGINT) FROM groups g WHERE g.venue = p.venue AND g.symbol = p.symbol) AS repeats,
       (SELECT count(*) FROM minutes m WHERE m.venue = p.venue AND m.symbol = p.symbol AND m.n_versions > 1) AS conflict_minutes,
       min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (WHERE time IS NOT NULL AND (high_price IS NULL OR low_price IS NULL)) AS null_price,
       count(*) FILTER (WHERE time IS NOT NULL AND high_price < low_price) AS swapped
FROM parsed p GROUP BY p.venue, p.symbol
