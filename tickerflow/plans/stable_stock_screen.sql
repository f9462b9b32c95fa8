-- Stable-stock screen: correlation of the 20-bar average with the close over the
-- 91 dates ending at the latest bar date, kept inside the closed band [0.5, 0.7].
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), anchor AS (
    SELECT max(time) AS a FROM daily_bars
), rng AS (
    SELECT b.* FROM bars b, anchor WHERE b.time BETWEEN a - 90 AND a
), avgd AS (
    SELECT ticker, time, close,
           avg(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
    FROM rng
), stats AS (
    SELECT ticker,
           CASE WHEN regr_sxx(ma20, close) * regr_syy(ma20, close) > 0
                THEN regr_sxy(ma20, close) / sqrt(regr_sxx(ma20, close) * regr_syy(ma20, close)) END AS r
    FROM avgd WHERE ma20 IS NOT NULL GROUP BY ticker
)
SELECT ticker, CAST(r AS FLOAT) AS correlation_coefficient, (SELECT a FROM anchor) AS time
FROM stats WHERE r BETWEEN 0.5 AND 0.7
