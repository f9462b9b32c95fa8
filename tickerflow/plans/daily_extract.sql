-- Bars of 2025-11-14 for the first 100 listings.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), first_n AS (SELECT ticker FROM listings ORDER BY listing_pos, ticker LIMIT 100)
SELECT time, open, high, low, close, volume, ticker FROM bars
WHERE time = DATE '2025-11-14' AND ticker IN (SELECT ticker FROM first_n)
