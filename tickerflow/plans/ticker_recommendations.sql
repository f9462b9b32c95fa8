-- The five tickers that each subscriber doesn't follow and that share most followers with theirs.
WITH live AS (SELECT DISTINCT ticker FROM listings WHERE delisted_on IS NULL),
f AS (
    SELECT DISTINCT s.subscriber_id, upper(trim(s.ticker)) AS ticker
    FROM subscriptions s JOIN subscribers u ON s.subscriber_id = u.subscriber_id AND u.status = 'active'
    WHERE s.cancelled_at IS NULL AND upper(trim(s.ticker)) IN (SELECT ticker FROM live)
),
common AS (SELECT x.ticker AS a, y.ticker AS b, count(*) AS n FROM f x JOIN f y USING (subscriber_id) WHERE x.ticker <> y.ticker GROUP BY ALL),
scored AS (
    SELECT f.subscriber_id, c.b AS ticker, CAST(sum(c.n) AS BIGINT) AS score FROM f JOIN common c ON f.ticker = c.a
    WHERE NOT EXISTS (SELECT 1 FROM f own WHERE own.subscriber_id = f.subscriber_id AND own.ticker = c.b) GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY score DESC, ticker) AS INTEGER) AS rank FROM scored)
SELECT subscriber_id, rank, ticker, score FROM ranked WHERE rank <= 5
