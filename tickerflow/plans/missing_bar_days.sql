-- Trading dates between each ticker's first and last bar that lack its bar.
WITH dates AS (SELECT DISTINCT time FROM daily_bars),
per AS (SELECT ticker, min(time) AS first_time, max(time) AS last_time, count(DISTINCT time) AS n_bars FROM daily_bars GROUP BY ticker)
SELECT ticker, first_time, last_time, n_bars,
       (SELECT count(*) FROM dates d WHERE d.time BETWEEN per.first_time AND per.last_time) - n_bars AS n_missing
FROM per
