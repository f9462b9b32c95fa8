-- Traded value by exchange, kind and day, with every subtotal.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
placed AS (
    SELECT t.*, coalesce(l.exchange, 'unlisted') AS exchange, coalesce(l.kind, 'unlisted') AS kind,
           CAST(t.ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day
    FROM ticks t LEFT JOIN listings l ON t.ticker = l.ticker
)
SELECT exchange, kind, day, count(*) AS n_trades, count(DISTINCT ticker) AS n_tickers, sum(size) AS volume, sum(price * size) AS turnover
FROM placed GROUP BY CUBE (exchange, kind, day)
