-- Per board snapshot: hourly alerts produced and chat messages sent to active subscribers live at that hour.
WITH board AS (SELECT DISTINCT * FROM board_rows), alerts AS (
    SELECT snapshot_ts, ticker FROM board
    WHERE ticker IN ('TLN', 'KVB', 'DMR', 'QAC', 'HXQ', 'BZS') AND macd_signal = 'Buy'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts ORDER BY board_pos) = 1
), subs AS (SELECT *, upper(trim(ticker)) AS nticker FROM subscriptions), sent AS (
    SELECT DISTINCT a.snapshot_ts, s.subscriber_id FROM alerts a JOIN subs s ON s.nticker = a.ticker
    WHERE s.created_at <= a.snapshot_ts AND (s.cancelled_at IS NULL OR s.cancelled_at > a.snapshot_ts)
      AND s.subscriber_id IN (SELECT subscriber_id FROM subscribers WHERE status = 'active')
)
SELECT b.snapshot_ts,
       (SELECT count(*) FROM alerts a WHERE a.snapshot_ts = b.snapshot_ts) AS n_alerts,
       (SELECT count(*) FROM sent m WHERE m.snapshot_ts = b.snapshot_ts) AS n_messages
FROM (SELECT DISTINCT snapshot_ts FROM board) b
