-- Last trade per ticker on the latest trading day with the previous day's last price.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks), last AS (
    SELECT ticker, day, last(price ORDER BY ts, trade_id) AS matched_price, last(size ORDER BY ts, trade_id) AS matched_volume,
           max(ts) AS last_ts
    FROM dticks GROUP BY ticker, day
), l AS (SELECT *, lag(matched_price) OVER (PARTITION BY ticker ORDER BY day) AS reference_price FROM last)
SELECT ticker, matched_price, matched_volume, last_ts, reference_price FROM l WHERE day = (SELECT max(day) FROM dticks)
