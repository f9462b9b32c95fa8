-- The screen replayed on every bar date of the last year.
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
picks AS (SELECT ticker, CAST(r AS FLOAT) AS correlation_coefficient, d AS time FROM stats WHERE r BETWEEN 0.5 AND 0.7)
SELECT * FROM picks
