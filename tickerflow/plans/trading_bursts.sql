-- Runs of at least five continuous trades with less than five minutes between them.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks WHERE session = 'LO'),
marked AS (
    SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) < 300000000 THEN 0 ELSE 1 END AS starts
    FROM ticks WINDOW w AS (PARTITION BY ticker ORDER BY ts, trade_id)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT ticker, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS n_trades, sum(size) AS volume,
       first(price ORDER BY ts, trade_id) AS first_price, last(price ORDER BY ts, trade_id) AS last_price
FROM runs GROUP BY ticker, run HAVING count(*) >= 5
