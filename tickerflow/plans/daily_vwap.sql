-- VWAP, turnover and trade count per ticker and day.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks)
SELECT ticker, day, count(*) AS n_trades, sum(size) AS volume, sum(price * size) AS turnover,
       CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vwap
FROM dticks GROUP BY ticker, day
