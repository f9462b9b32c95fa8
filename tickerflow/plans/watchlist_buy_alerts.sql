-- Per saved watchlist and snapshot, the first Buy ticker in the list's order.
WITH items AS (
    SELECT watchlist_id, subscriber_id, upper(trim(u.item)) AS ticker, u.i
    FROM watchlists, unnest(string_split(tickers, ',')) WITH ORDINALITY AS u(item, i)
), firsts AS (
    SELECT watchlist_id, subscriber_id, ticker, min(i) AS i FROM items WHERE ticker <> '' GROUP BY ALL
), pos AS (SELECT *, CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY i) AS INTEGER) AS position FROM firsts),
board AS (SELECT DISTINCT * FROM board_rows), buys AS (SELECT snapshot_ts, ticker, price FROM board WHERE macd_signal = 'Buy')
SELECT watchlist_id, subscriber_id, snapshot_ts, ticker, price, position FROM pos JOIN buys USING (ticker)
QUALIFY row_number() OVER (PARTITION BY watchlist_id, snapshot_ts ORDER BY position) = 1
