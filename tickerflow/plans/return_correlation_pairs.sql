-- Top five partners per ticker by Pearson correlation of daily returns over common dates (at least 60).
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), closes AS (SELECT ticker, time, close FROM bars WHERE close IS NOT NULL),
r AS (
    SELECT ticker, time, close / lag(close) OVER (PARTITION BY ticker ORDER BY time) - 1 AS ret FROM closes
), rr AS (SELECT * FROM r WHERE ret IS NOT NULL),
p AS (
    SELECT a.ticker, b.ticker AS partner, count(*) AS n_common, var_pop(a.ret) AS va, var_pop(b.ret) AS vb,
           covar_pop(a.ret, b.ret) AS cv
    FROM rr a JOIN rr b ON a.time = b.time AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
), c AS (SELECT ticker, partner, cv / sqrt(va * vb) AS corr, n_common FROM p WHERE n_common >= 60 AND va > 0 AND vb > 0)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY corr DESC, partner) AS INTEGER) AS rank, partner, corr, n_common
FROM c QUALIFY rank <= 5
