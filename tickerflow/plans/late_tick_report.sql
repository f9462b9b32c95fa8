-- Daily arrival lag profile of the trade feed.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks)
SELECT day, count(*) AS n_trades, count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 60000000) AS n_late_minute,
       count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 3600000000) AS n_late_hour,
       max(epoch_us(recv_ts) - epoch_us(ts)) / 1e6 AS max_lag_seconds
FROM dticks GROUP BY day
