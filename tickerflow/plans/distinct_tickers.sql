-- Tickers with a bar in the trailing 90-day range.
WITH anchor AS (SELECT max(time) AS a FROM daily_bars)
SELECT DISTINCT ticker FROM daily_bars, anchor WHERE time BETWEEN a - 90 AND a
