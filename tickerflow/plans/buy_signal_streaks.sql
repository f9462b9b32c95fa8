-- Runs of consecutive Buy snapshots per ticker.
WITH board AS (SELECT DISTINCT * FROM board_rows), per AS (SELECT ticker, snapshot_ts, bool_and(coalesce(macd_signal = 'Buy', false)) AS b FROM board GROUP BY ALL),
g AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ts) - row_number() OVER (PARTITION BY ticker, b ORDER BY snapshot_ts) AS grp FROM per)
SELECT ticker, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS n_snapshots FROM g WHERE b GROUP BY ticker, grp
