-- MA20, MA50 and MA100 of the close, null until each frame is full.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), closes AS (SELECT ticker, time, close FROM bars WHERE close IS NOT NULL)
SELECT ticker, time, close,
  CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
  CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma50,
  CASE WHEN row_number() OVER w >= 100 THEN avg(close) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS ma100
FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY time)
