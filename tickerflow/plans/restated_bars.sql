-- Bars whose values differ between the two latest fetches holding them.
WITH f AS (SELECT DISTINCT * FROM daily_bars),
r AS (
    SELECT *, row_number() OVER w AS rn, lead(fetched_on) OVER w AS pf, lead(open) OVER w AS po, lead(high) OVER w AS ph,
           lead(low) OVER w AS pl, lead(close) OVER w AS pc, lead(volume) OVER w AS pv
    FROM f WINDOW w AS (PARTITION BY ticker, time ORDER BY fetched_on DESC)
), c AS (
    SELECT ticker, time, pf AS prev_fetched_on, fetched_on,
           concat_ws(',', CASE WHEN open IS DISTINCT FROM po THEN 'open' END, CASE WHEN high IS DISTINCT FROM ph THEN 'high' END,
                     CASE WHEN low IS DISTINCT FROM pl THEN 'low' END, CASE WHEN close IS DISTINCT FROM pc THEN 'close' END,
                     CASE WHEN volume IS DISTINCT FROM pv THEN 'volume' END) AS changed
    FROM r WHERE rn = 1 AND pf IS NOT NULL
)
SELECT * FROM c WHERE changed <> ''
