-- Listed tickers without a bar in the last 10 days before the latest bar date.
WITH anchor AS (SELECT max(time) AS a FROM daily_bars),
last AS (SELECT ticker, max(time) AS last_time FROM daily_bars GROUP BY ticker),
j AS (SELECT l.ticker, last.last_time FROM listings l LEFT JOIN last USING (ticker) WHERE l.delisted_on IS NULL)
SELECT ticker, last_time, CAST(a - last_time AS INTEGER) AS days_behind FROM j, anchor
WHERE last_time IS NULL OR last_time <= a - 10
