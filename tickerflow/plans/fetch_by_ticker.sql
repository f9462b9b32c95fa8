-- The newest bar of each listed ticker and day of the last year, and an error row for tickers without bars.
WITH kept AS (
    SELECT DISTINCT * FROM daily_bars WHERE time BETWEEN DATE '2025-11-14' - 365 AND DATE '2025-11-14'
    QUALIFY rank() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
)
SELECT k.time, k.open, k.high, k.low, k.close, k.volume, l.ticker,
       CASE WHEN k.time IS NULL THEN 'no bars stored for ' || l.ticker END AS error
FROM (SELECT DISTINCT ticker FROM listings) l LEFT JOIN kept k ON k.ticker = l.ticker
