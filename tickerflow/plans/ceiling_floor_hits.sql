-- Ticker-days whose matched price touched the ceiling or floor.
WITH depth AS (SELECT DISTINCT * FROM depth_quotes), ddepth AS (SELECT *, CAST(captured_at AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM depth)
SELECT ticker, day, count(*) FILTER (WHERE matched_price >= ceiling_price) AS n_ceiling,
       count(*) FILTER (WHERE matched_price <= floor_price) AS n_floor
FROM ddepth WHERE matched_price >= ceiling_price OR matched_price <= floor_price GROUP BY ticker, day
