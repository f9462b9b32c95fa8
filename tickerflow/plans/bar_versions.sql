-- Each daily bar from the trades that had arrived by the end of each day on which some did.
WITH ticks AS (
    SELECT DISTINCT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS time, CAST(recv_ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS arrived
    FROM trade_ticks
), v AS (SELECT DISTINCT ticker, time, arrived AS known_on FROM ticks)
SELECT v.ticker, v.time, v.known_on, first(t.price ORDER BY t.ts, t.trade_id) AS open, max(t.price) AS high, min(t.price) AS low,
       last(t.price ORDER BY t.ts, t.trade_id) AS close, sum(t.size) AS volume, count(*) AS n_trades
FROM v JOIN ticks t ON t.ticker = v.ticker AND t.time = v.time AND t.arrived <= v.known_on GROUP BY ALL
