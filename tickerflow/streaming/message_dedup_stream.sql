-- Each message id once.
SELECT DISTINCT message_id, publish_time, data FROM quote_messages
