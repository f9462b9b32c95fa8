-- Distinct active subscribers and rows per ticker.
WITH subs AS (SELECT *, upper(trim(ticker)) AS nticker FROM subscriptions)
SELECT nticker AS ticker, count(DISTINCT subscriber_id) AS n_subscribers, count(*) AS n_rows FROM subs
WHERE cancelled_at IS NULL AND subscriber_id IN (SELECT subscriber_id FROM subscribers WHERE status = 'active') GROUP BY nticker
