-- Whether each snapshot has a Buy row, and how many.
WITH board AS (SELECT DISTINCT * FROM board_rows)
SELECT snapshot_ts, count(*) FILTER (WHERE macd_signal = 'Buy') > 0 AS has_buy,
       count(*) FILTER (WHERE macd_signal = 'Buy') AS n_buy, count(*) AS n_rows
FROM board GROUP BY snapshot_ts
