-- Per screen date: picks, complete forward windows, winners, hit rate and mean 20-bar forward return.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), l AS (SELECT max(time) AS a FROM daily_bars),
dates AS (SELECT DISTINCT time AS d FROM bars, l WHERE time BETWEEN a - 364 AND a),
ex AS (SELECT dates.d, b.ticker, b.time, b.close FROM dates JOIN bars b ON b.time BETWEEN dates.d - 90 AND dates.d),
avgd AS (
    SELECT d, ticker, time, close,
           avg(close) OVER (PARTITION BY d, ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
    FROM ex
), stats AS (SELECT d, ticker, CASE WHEN regr_sxx(ma20, close) * regr_syy(ma20, close) > 0 THEN regr_sxy(ma20, close) / sqrt(regr_sxx(ma20, close) * regr_syy(ma20, close)) END AS r FROM avgd WHERE ma20 IS NOT NULL GROUP BY d, ticker),
picks AS (SELECT ticker, CAST(r AS FLOAT) AS correlation_coefficient, d AS time FROM stats WHERE r BETWEEN 0.5 AND 0.7), c AS (
    SELECT ticker, time, close, row_number() OVER (PARTITION BY ticker ORDER BY time) AS k FROM bars WHERE close IS NOT NULL
), e AS (
    SELECT p.time, p.ticker, c.close AS entry_close, c.k FROM picks p ASOF JOIN c ON p.ticker = c.ticker AND p.time >= c.time
), fwd AS (
    SELECT e.time, e.ticker, e.entry_close, x.time AS exit_time, x.close AS exit_close, x.close / e.entry_close - 1 AS fwd_ret
FROM e LEFT JOIN c x ON x.ticker = e.ticker AND x.k = e.k + 20
)
SELECT time, count(*) AS n_picks, count(fwd_ret) AS n_complete, count(*) FILTER (WHERE fwd_ret > 0) AS n_positive,
       avg(fwd_ret) AS avg_fwd_ret,
       CASE WHEN count(fwd_ret) > 0 THEN count(*) FILTER (WHERE fwd_ret > 0) / count(fwd_ret) END AS hit_rate
FROM fwd GROUP BY time
