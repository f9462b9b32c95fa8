-- Each current follow with the latest quote of its ticker.
WITH depth AS (SELECT DISTINCT * FROM depth_quotes),
latest AS (
    SELECT ticker, captured_at, reference_price, matched_price, matched_volume FROM depth
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY captured_at DESC) = 1
), subs AS (SELECT *, upper(trim(ticker)) AS nticker FROM subscriptions), f AS (SELECT DISTINCT subscriber_id, nticker AS ticker FROM subs WHERE cancelled_at IS NULL)
SELECT f.subscriber_id, f.ticker, l.captured_at, l.reference_price, l.matched_price, l.matched_volume FROM f JOIN latest l USING (ticker)
