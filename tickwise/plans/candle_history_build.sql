-- Typed history: one row per series minute that has a single version after exact repeats merge.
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
SELECT v.venue, v.symbol, v.time, v.open_ts AS open_time, open_price, high_price, low_price, close_price, volume,
       close_ts AS close_time, quote_asset_volume, taker_buy_asset_volume, taker_buy_quote_volume, number_of_trades,
       privious_close_price, privious_open_price, (high_price + low_price) / 2 AS price, price_change
FROM versions v JOIN minutes m ON v.venue = m.venue AND v.symbol = m.symbol AND v.time = m.time
WHERE m.n_versions = 1
