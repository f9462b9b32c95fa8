-- The ten tickers with the highest turnover each day.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks), t AS (SELECT day, ticker, sum(price * size) AS turnover FROM dticks GROUP BY day, ticker),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY turnover DESC NULLS LAST, ticker) AS INTEGER) AS rank, ticker, turnover FROM t)
SELECT * FROM r WHERE rank <= 10
