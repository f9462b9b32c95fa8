-- Tickers with at least 5% of an hour's trade rows, replays included.
WITH c AS (
    SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, ticker, count(*) AS n FROM trade_ticks GROUP BY ALL
), t AS (SELECT *, sum(n) OVER (PARTITION BY hour) AS total FROM c)
SELECT hour, ticker, n AS approx_count FROM t WHERE n >= 0.05 * total
