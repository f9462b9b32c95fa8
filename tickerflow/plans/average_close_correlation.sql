-- Correlation of the 20-bar average with the close per ticker over the trailing range.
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
)
SELECT ticker, regr_count(ma20, close) AS n_pairs, CASE WHEN regr_sxx(ma20, close) * regr_syy(ma20, close) > 0 THEN regr_sxy(ma20, close) / sqrt(regr_sxx(ma20, close) * regr_syy(ma20, close)) END AS correlation
FROM kept GROUP BY ticker
