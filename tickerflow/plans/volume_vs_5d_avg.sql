-- Volume against the mean of the five previous bars.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), a AS (
    SELECT ticker, time, volume, avg(volume) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS avg5
    FROM bars
)
SELECT ticker, time, volume, avg5, CASE WHEN avg5 <> 0 THEN volume / avg5 END AS ratio FROM a
