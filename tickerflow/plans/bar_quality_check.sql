-- Quarantined bars with the first failed check.
WITH checked AS (
    SELECT *, CASE
        WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
        WHEN high < low THEN 'range'
        WHEN open < low OR open > high THEN 'open_out_of_range'
        WHEN close < low OR close > high THEN 'close_out_of_range'
        WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
    FROM daily_bars
)
SELECT * FROM checked WHERE reason IS NOT NULL
