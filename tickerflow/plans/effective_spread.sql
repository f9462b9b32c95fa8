-- Trades against their ticker's latest two-sided quote of the same exchange day.
WITH t AS (
    SELECT DISTINCT trade_id, ticker, ts, price, size, CAST((ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS day
    FROM trade_ticks WHERE side IN ('B', 'S') AND size > 0
), q AS (
    SELECT DISTINCT ticker, captured_at, (bid_1_price + ask_1_price) / 2 AS mid, CAST((captured_at AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS day
    FROM depth_quotes WHERE bid_1_price > 0 AND ask_1_price > 0
), m AS (SELECT t.*, q.mid FROM t ASOF LEFT JOIN q ON t.ticker = q.ticker AND t.day = q.day AND t.ts >= q.captured_at)
SELECT ticker, day, count(*) AS n_trades, count(mid) AS n_quoted,
       10000 * sum(2 * abs(price - mid) / mid * size) / sum(size) FILTER (mid IS NOT NULL) AS avg_spread_bps
FROM m GROUP BY ticker, day HAVING count(mid) > 0
