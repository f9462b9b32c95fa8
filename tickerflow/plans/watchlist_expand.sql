-- Clean tickers of each saved watchlist with position and listing flag.
WITH items AS (
    SELECT watchlist_id, subscriber_id, upper(trim(u.item)) AS ticker, u.i
    FROM watchlists, unnest(string_split(tickers, ',')) WITH ORDINALITY AS u(item, i)
), firsts AS (
    SELECT watchlist_id, subscriber_id, ticker, min(i) AS i FROM items WHERE ticker <> '' GROUP BY ALL
), pos AS (SELECT *, CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY i) AS INTEGER) AS position FROM firsts)
SELECT watchlist_id, ticker, subscriber_id, position, ticker IN (SELECT ticker FROM listings) AS listed FROM pos
