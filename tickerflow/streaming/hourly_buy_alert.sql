-- First watchlist Buy per snapshot, with the alert sentence.
WITH board AS (SELECT DISTINCT * FROM board_rows), alerts AS (
    SELECT snapshot_ts, ticker, price, macd_signal,
           '`The ''' || ticker || ''' is good to buy at price '
             || CASE WHEN price IS NULL OR isnan(price) THEN 'nan' ELSE printf('%.1f', price) END
             || ' - MACD signal: ' || macd_signal || '`' AS alert_text
    FROM board WHERE ticker IN ('TLN', 'KVB', 'DMR', 'QAC', 'HXQ', 'BZS') AND macd_signal = 'Buy'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts ORDER BY board_pos) = 1
)
SELECT * FROM alerts
