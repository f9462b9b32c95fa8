-- Latest bar date over all tickers and fetches.
SELECT max(time) AS time FROM daily_bars
