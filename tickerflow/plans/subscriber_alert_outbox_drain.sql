-- Alerts without a sent mark, numbered per chat from the oldest on.
SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY queued_at, alert_id)::INTEGER AS send_order, alert_id, alert_text, queued_at
FROM (SELECT DISTINCT chat_id, alert_id, alert_text, queued_at FROM alert_outbox)
WHERE alert_id NOT IN (SELECT alert_id FROM alert_sends WHERE status = 'sent' AND alert_id IS NOT NULL)
