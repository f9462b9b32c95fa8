-- Trend line per ticker with its next-bar forecast.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), anchor AS (SELECT max(time) AS a FROM daily_bars),
rng AS (SELECT b.* FROM bars b, anchor WHERE b.time BETWEEN a - 90 AND a),
avgd AS (
    SELECT ticker, time, close,
           avg(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
    FROM rng
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time) - 1 AS x FROM avgd WHERE ma20 IS NOT NULL
), fit AS (
    SELECT ticker, count(*) AS n, regr_slope(ma20, x) AS slope, regr_intercept(ma20, x) AS intercept, regr_r2(ma20, x) AS r2
    FROM kept GROUP BY ticker
)
SELECT ticker, n, slope, intercept, r2, intercept + slope * n AS forecast, slope > 0 AS rising FROM fit WHERE n >= 2
