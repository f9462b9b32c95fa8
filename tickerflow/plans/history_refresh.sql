-- The warehouse table after the nightly refresh of 2025-11-14.
WITH bars AS (
    SELECT * FROM daily_bars WHERE fetched_on <= DATE '2025-11-14'
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), universe AS (
    SELECT ticker FROM listings
    WHERE listed_on <= DATE '2025-11-14' AND (delisted_on IS NULL OR delisted_on > DATE '2025-11-14')
)
SELECT time, open, high, low, close, volume, ticker FROM bars
WHERE time BETWEEN DATE '2025-11-14' - 365 AND DATE '2025-11-14' AND ticker IN (SELECT ticker FROM universe)
