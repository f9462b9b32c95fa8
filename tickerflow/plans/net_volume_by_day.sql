-- Buy, sell and net volume per ticker and day.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks),
dticks AS (SELECT *, CAST(ts AT TIME ZONE 'Asia/Ho_Chi_Minh' AS DATE) AS day FROM ticks), s AS (
    SELECT ticker, day, coalesce(sum(size) FILTER (WHERE side = 'B'), 0) AS buy_volume,
           coalesce(sum(size) FILTER (WHERE side = 'S'), 0) AS sell_volume
    FROM dticks WHERE side IN ('B', 'S') AND size IS NOT NULL GROUP BY ticker, day
)
SELECT ticker, day, buy_volume, sell_volume, buy_volume - sell_volume AS net_volume,
       CASE WHEN buy_volume + sell_volume <> 0 THEN 100 * (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS net_volume_pct
FROM s
