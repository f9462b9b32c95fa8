-- Beta and alpha of each ticker against the equal-weighted market return.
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
), rm AS (SELECT *, avg(ret) OVER (PARTITION BY time) AS m FROM r WHERE ret IS NOT NULL),
s AS (
    SELECT ticker, count(*) AS n, regr_slope(ret, m) AS beta, regr_intercept(ret, m) AS alpha,
           CASE WHEN regr_sxx(ret, m) * regr_syy(ret, m) > 0 THEN regr_sxy(ret, m) / sqrt(regr_sxx(ret, m) * regr_syy(ret, m)) END AS rr, var_pop(m) AS vm
    FROM rm GROUP BY ticker
)
SELECT ticker, n, CASE WHEN vm > 0 THEN beta END AS beta, CASE WHEN vm > 0 THEN alpha END AS alpha,
       CASE WHEN vm > 0 THEN rr * rr END AS r2
FROM s WHERE n >= 20
