-- Every candle with its high, low and mid price.
SELECT venue, symbol, open_time, high_price, low_price, (high_price + low_price) / 2 AS price FROM candles
