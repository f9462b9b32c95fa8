-- Least-squares slope of close over each full 20-bar frame.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), k AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time) AS k FROM bars),
f AS (
    SELECT ticker, time, count(*) OVER w AS nf, regr_slope(close, k) OVER w AS slope, count(close) OVER w AS n_used
    FROM k WINDOW w AS (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, time, slope, CAST(n_used AS INTEGER) AS n_used FROM f WHERE nf = 20
