-- Quarters of an hour in which a ticker's price moved by 2% or more.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks WHERE session IS DISTINCT FROM 'PT' AND price > 0),
w AS (
    SELECT ticker, to_timestamp((epoch_us(ts) // 900000000) * 900) AS window_start, min(price) AS low, max(price) AS high,
           first(trade_id ORDER BY price, ts, trade_id) AS first_low, first(trade_id ORDER BY price DESC, ts, trade_id) AS first_high,
           first(ts ORDER BY price, ts, trade_id) AS low_ts, first(ts ORDER BY price DESC, ts, trade_id) AS high_ts
    FROM ticks GROUP BY ALL
)
SELECT ticker, window_start, low, high, CASE WHEN (low_ts, first_low) < (high_ts, first_high) THEN 'up' ELSE 'down' END AS direction
FROM w WHERE 100 * (high - low) >= 2 * low
