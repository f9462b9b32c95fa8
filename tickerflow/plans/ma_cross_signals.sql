-- Bars where the 20-bar average crosses the 50-bar average.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), closes AS (SELECT ticker, time, close FROM bars WHERE close IS NOT NULL), m AS (
    SELECT ticker, time,
      CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
      CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma50
    FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY time)
), p AS (
    SELECT *, lag(ma20) OVER (PARTITION BY ticker ORDER BY time) AS p20, lag(ma50) OVER (PARTITION BY ticker ORDER BY time) AS p50 FROM m
), c AS (
    SELECT ticker, time, CASE WHEN p20 <= p50 AND ma20 > ma50 THEN 'up' WHEN p20 >= p50 AND ma20 < ma50 THEN 'down' END AS "cross", ma20, ma50
    FROM p WHERE ma20 IS NOT NULL AND ma50 IS NOT NULL AND p20 IS NOT NULL AND p50 IS NOT NULL
)
SELECT * FROM c WHERE "cross" IS NOT NULL
