-- Volume and trades per ticker, day and session, with the day share.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks), s AS (
    SELECT ticker, day, session, count(*) AS n_trades, sum(size) AS volume FROM dticks GROUP BY ticker, day, session
), t AS (SELECT *, sum(volume) OVER (PARTITION BY ticker, day) AS tot FROM s)
SELECT ticker, day, session, n_trades, volume, CASE WHEN tot <> 0 THEN volume / tot END AS share FROM t
