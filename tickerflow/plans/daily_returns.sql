-- Close-to-close simple and log returns per bar.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), closes AS (SELECT ticker, time, close FROM bars WHERE close IS NOT NULL), rets AS (
    SELECT ticker, time, close, lag(close) OVER (PARTITION BY ticker ORDER BY time) AS prev_close FROM closes
), r AS (
    SELECT ticker, time, close, prev_close,
           CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret,
           CASE WHEN prev_close <> 0 AND close / prev_close > 0 THEN ln(close / prev_close) END AS log_ret
    FROM rets
)
SELECT ticker, time, close, prev_close, ret, log_ret FROM r
