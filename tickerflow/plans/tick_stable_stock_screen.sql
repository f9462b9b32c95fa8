-- Correlation screen over daily bars built from trades.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks), tbars AS (
    SELECT day AS time, first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, trade_id) AS close, sum(size) AS volume, ticker
    FROM dticks GROUP BY ticker, day
), anchor AS (SELECT max(time) AS a FROM tbars),
rng AS (SELECT b.* FROM tbars b, anchor WHERE b.time BETWEEN a - 90 AND a),
avgd AS (
    SELECT ticker, time, close,
           avg(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
    FROM rng
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time) - 1 AS x FROM avgd WHERE ma20 IS NOT NULL
), stats AS (
    SELECT ticker, CASE WHEN regr_sxx(ma20, close) * regr_syy(ma20, close) > 0 THEN regr_sxy(ma20, close) / sqrt(regr_sxx(ma20, close) * regr_syy(ma20, close)) END AS r FROM kept GROUP BY ticker
)
SELECT ticker, CAST(r AS FLOAT) AS correlation_coefficient, (SELECT a FROM anchor) AS time
FROM stats WHERE r BETWEEN 0.5 AND 0.7
