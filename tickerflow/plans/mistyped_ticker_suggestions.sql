-- Typed tickers that match no listing, with the most followed live ticker at an edit distance of one.
WITH f AS (
    SELECT s.subscriber_id, u.chat_id, upper(trim(s.ticker)) AS typed FROM subscriptions s
    JOIN subscribers u ON s.subscriber_id = u.subscriber_id AND u.status = 'active' WHERE s.cancelled_at IS NULL
), n AS (SELECT typed AS ticker, count(DISTINCT subscriber_id) AS n FROM f GROUP BY typed),
wrong AS (SELECT DISTINCT * FROM f WHERE typed NOT IN (SELECT ticker FROM listings)),
near AS (
    SELECT w.typed, l.ticker, coalesce(n.n, 0) AS n FROM (SELECT DISTINCT typed FROM wrong) w
    JOIN listings l ON l.delisted_on IS NULL AND levenshtein(w.typed, l.ticker) = 1 LEFT JOIN n ON n.ticker = l.ticker
), best AS (SELECT typed, first(ticker ORDER BY n DESC, ticker) AS suggestion FROM near GROUP BY typed)
SELECT w.subscriber_id, w.typed, w.chat_id, b.suggestion FROM wrong w LEFT JOIN best b USING (typed)
