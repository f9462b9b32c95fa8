-- Daily best bid-ask spread statistics per ticker.
WITH depth AS (SELECT DISTINCT * FROM depth_quotes), ddepth AS (SELECT *, CAST(captured_at AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM depth)
SELECT ticker, day, count(*) AS n_snapshots, count(ask_1_price - bid_1_price) AS n_spread,
       avg(ask_1_price - bid_1_price) AS avg_spread, max(ask_1_price - bid_1_price) AS max_spread,
       avg(CASE WHEN matched_price > 0 THEN (ask_1_price - bid_1_price) / matched_price END) AS avg_rel_spread
FROM ddepth GROUP BY ticker, day
