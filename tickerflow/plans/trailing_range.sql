-- Deduplicated bars of the 91 dates ending at the latest bar date.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), anchor AS (SELECT max(time) AS a FROM daily_bars)
SELECT time, open, high, low, close, volume, ticker FROM bars, anchor WHERE time BETWEEN a - 90 AND a
