-- Daily OHLCV bars from deduplicated trades, by exchange-local day.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks)
SELECT day AS time, first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close, sum(size) AS volume, ticker
FROM dticks GROUP BY ticker, day
