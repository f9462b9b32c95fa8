-- Each hourly alert delivered to every active subscriber live at that hour.
WITH board AS (SELECT DISTINCT * FROM board_rows), alerts AS (
    SELECT snapshot_ts, ticker, price, macd_signal,
           '`The ''' || ticker || ''' is good to buy at price '
             || CASE WHEN price IS NULL OR isnan(price) THEN 'nan' ELSE printf('%.1f', price) END
             || ' - MACD signal: ' || macd_signal || '`' AS alert_text
    FROM board WHERE ticker IN ('TLN', 'KVB', 'DMR', 'QAC', 'HXQ', 'BZS') AND macd_signal = 'Buy'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts ORDER BY board_pos) = 1
), subs AS (SELECT *, upper(trim(ticker)) AS nticker FROM subscriptions), d AS (
    SELECT DISTINCT a.snapshot_ts, s.subscriber_id, a.ticker, a.alert_text FROM alerts a JOIN subs s ON s.nticker = a.ticker
    WHERE s.created_at <= a.snapshot_ts AND (s.cancelled_at IS NULL OR s.cancelled_at > a.snapshot_ts)
)
SELECT d.snapshot_ts, d.subscriber_id, d.ticker, u.chat_id, d.alert_text FROM d JOIN subscribers u USING (subscriber_id) WHERE u.status = 'active'
