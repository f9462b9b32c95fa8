-- Current quote of each ticker of the watchlist KVB,TLN.
WITH depth AS (SELECT DISTINCT * FROM depth_quotes),
latest AS (
    SELECT ticker, captured_at, reference_price, matched_price, matched_volume FROM depth
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY captured_at DESC) = 1
)
SELECT * FROM latest WHERE ticker IN ('KVB', 'TLN')
