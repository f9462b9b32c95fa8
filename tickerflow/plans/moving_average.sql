-- 20-bar moving average of the close for every deduplicated bar.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
)
SELECT ticker, time, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma
FROM bars
