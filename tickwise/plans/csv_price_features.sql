-- Feature table from export lines: exact trailing means per series named by the path.
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '^(?:.*/)?exports/([^/]+)/([^/]+)/[^/]+\.csv$', 1) AS venue,
         regexp_extract(file_name, '^(?:.*/)?exports/([^/]+)/([^/]+)/[^/]+\.csv$', 2) AS symbol,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS txt
  FROM candle_lines
), s AS (
  SELECT *, string_split(txt, ',') AS parts FROM l
  WHERE NOT regexp_full_match(txt, '\s*') AND txt <> 'open_time,open_price,high_price,low_price,close_price,volume,close_time,quote_asset_volume,taker_buy_asset_volume,taker_buy_quote_volume,number_of_trades,privious_close_price,privious_open_price,price,price_change'
), f AS (
  SELECT file_name, line_no, line, venue, symbol, len(parts) AS n_fields,
         regexp_replace(coalesce(parts[1], ''), '^"(.*)"$', '\1') AS f0,
         regexp_replace(coalesce(parts[2], ''), '^"(.*)"$', '\1') AS f1,
         regexp_replace(coalesce(parts[3], ''), '^"(.*)"$', '\1') AS f2,
         regexp_replace(coalesce(parts[4], ''), '^"(.*)"$', '\1') AS f3,
         regexp_replace(coalesce(parts[5], ''), '^"(.*)"$', '\1') AS f4,
         regexp_replace(coalesce(parts[6], ''), '^"(.*)"$', '\1') AS f5,
         regexp_replace(coalesce(parts[7], ''), '^"(.*)"$', '\1') AS f6,
         regexp_replace(coalesce(parts[8], ''), '^"(.*)"$', '\1') AS f7,
         regexp_replace(coalesce(parts[9], ''), '^"(.*)"$', '\1') AS f8,
         regexp_replace(coalesce(parts[10], ''), '^"(.*)"$', '\1') AS f9,
         regexp_replace(coalesce(parts[11], ''), '^"(.*)"$', '\1') AS f10,
         regexp_replace(coalesce(parts[12], ''), '^"(.*)"$', '\1') AS f11,
         regexp_replace(coalesce(parts[13], ''), '^"(.*)"$', '\1') AS f12,
         regexp_replace(coalesce(parts[14], ''), '^"(.*)"$', '\1') AS f13,
         regexp_replace(coalesce(parts[15], ''), '^"(.*)"$', '\1') AS f14
  FROM s
), typed AS (
  SELECT file_name, line_no, line, venue, symbol, n_fields,
         CASE WHEN regexp_full_match(regexp_replace(f0, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_strptime(substr(regexp_replace(f0, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || substr(regexp_replace(f0, '^\s+|\s+$', '', 'g'), 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract(regexp_replace(f0, '^\s+|\s+$', '', 'g'), '\.(\d{1,6})', 1), 6, '0'), '000000'), '0') AS BIGINT)) END AS open_time,
         CASE WHEN regexp_full_match(f1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f1 AS DOUBLE) END AS open_price,
         CASE WHEN regexp_full_match(f2, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f2 AS DOUBLE) END AS high_price,
         CASE WHEN regexp_full_match(f3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f3 AS DOUBLE) END AS low_price,
         CASE WHEN regexp_full_match(f4, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f4 AS DOUBLE) END AS close_price,
         CASE WHEN regexp_full_match(f5, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f5 AS DOUBLE) END AS volume,
         CASE WHEN regexp_full_match(regexp_replace(f6, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_strptime(substr(regexp_replace(f6, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || substr(regexp_replace(f6, '^\s+|\s+$', '', 'g'), 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract(regexp_replace(f6, '^\s+|\s+$', '', 'g'), '\.(\d{1,6})', 1), 6, '0'), '000000'), '0') AS BIGINT)) END AS close_time,
         CASE WHEN regexp_full_match(f7, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f7 AS DOUBLE) END AS quote_asset_volume,
         CASE WHEN regexp_full_match(f8, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND CAST(f8 AS DOUBLE) = floor(CAST(f8 AS DOUBLE)) AND abs(CAST(f8 AS DOUBLE)) <= 2147483647 THEN CAST(CAST(f8 AS DOUBLE) AS INTEGER) END AS taker_buy_asset_volume,
         CASE WHEN regexp_full_match(f9, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f9 AS DOUBLE) END AS taker_buy_quote_volume,
         CASE WHEN regexp_full_match(f10, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f10 AS DOUBLE) END AS number_of_trades,
         CASE WHEN regexp_full_match(f11, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f11 AS DOUBLE) END AS privious_close_price,
         CASE WHEN regexp_full_match(f12, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f12 AS DOUBLE) END AS privious_open_price,
         CASE WHEN regexp_full_match(f13, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f13 AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(f14, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f14 AS DOUBLE) END AS price_change,
         (f0 = '' OR (CASE WHEN regexp_full_match(regexp_replace(f0, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_strptime(substr(regexp_replace(f0, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || substr(regexp_replace(f0, '^\s+|\s+$', '', 'g'), 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract(regexp_replace(f0, '^\s+|\s+$', '', 'g'), '\.(\d{1,6})', 1), 6, '0'), '000000'), '0') AS BIGINT)) END) IS NOT NULL) AND 
         (f1 = '' OR (CASE WHEN regexp_full_match(f1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f1 AS DOUBLE) END) IS NOT NULL) AND 
         (f2 = '' OR (CASE WHEN regexp_full_match(f2, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f2 AS DOUBLE) END) IS NOT NULL) AND 
         (f3 = '' OR (CASE WHEN regexp_full_match(f3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f3 AS DOUBLE) END) IS NOT NULL) AND 
         (f4 = '' OR (CASE WHEN regexp_full_match(f4, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f4 AS DOUBLE) END) IS NOT NULL) AND 
         (f5 = '' OR (CASE WHEN regexp_full_match(f5, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f5 AS DOUBLE) END) IS NOT NULL) AND 
         (f6 = '' OR (CASE WHEN regexp_full_match(regexp_replace(f6, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_strptime(substr(regexp_replace(f6, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || substr(regexp_replace(f6, '^\s+|\s+$', '', 'g'), 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract(regexp_replace(f6, '^\s+|\s+$', '', 'g'), '\.(\d{1,6})', 1), 6, '0'), '000000'), '0') AS BIGINT)) END) IS NOT NULL) AND 
         (f7 = '' OR (CASE WHEN regexp_full_match(f7, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f7 AS DOUBLE) END) IS NOT NULL) AND 
         (f8 = '' OR (CASE WHEN regexp_full_match(f8, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND CAST(f8 AS DOUBLE) = floor(CAST(f8 AS DOUBLE)) AND abs(CAST(f8 AS DOUBLE)) <= 2147483647 THEN CAST(CAST(f8 AS DOUBLE) AS INTEGER) END) IS NOT NULL) AND 
         (f9 = '' OR (CASE WHEN regexp_full_match(f9, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f9 AS DOUBLE) END) IS NOT NULL) AND 
         (f10 = '' OR (CASE WHEN regexp_full_match(f10, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f10 AS DOUBLE) END) IS NOT NULL) AND 
         (f11 = '' OR (CASE WHEN regexp_full_match(f11, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f11 AS DOUBLE) END) IS NOT NULL) AND 
         (f12 = '' OR (CASE WHEN regexp_full_match(f12, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f12 AS DOUBLE) END) IS NOT NULL) AND 
         (f13 = '' OR (CASE WHEN regexp_full_match(f13, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f13 AS DOUBLE) END) IS NOT NULL) AND 
         (f14 = '' OR (CASE WHEN regexp_full_match(f14, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(f14 AS DOUBLE) END) IS NOT NULL) AS all_ok
  FROM f
), prices AS (
  SELECT venue, symbol, CAST(floor(epoch(open_time)) AS BIGINT) AS time, (high_price + low_price) / 2 AS price
  FROM typed WHERE n_fields = 15 AND all_ok AND open_time IS NOT NULL
)
SELECT venue, symbol, time, price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) OVER w100 AS DOUBLE) / nullif(count(price) OVER w100, 0) AS avg_of_last_100_price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) OVER w1000 AS DOUBLE) / nullif(count(price) OVER w1000, 0) AS avg_of_last_1000_price,
       CAST(sum(CAST(price AS DECIMAL(27, 9))) OVER w10000 AS DOUBLE) / nullif(count(price) OVER w10000, 0) AS avg_of_last_10000_price
FROM prices
WINDOW w100 AS (PARTITION BY venue, symbol ORDER BY time, price NULLS FIRST ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       w1000 AS (PARTITION BY venue, symbol ORDER BY time, price NULLS FIRST ROWS BETWEEN 999 PRECEDING AND CURRENT ROW),
       w10000 AS (PARTITION BY venue, symbol ORDER BY time, price NULLS FIRST ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW)
