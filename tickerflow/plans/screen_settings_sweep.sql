-- Returns over the next 20 bars by length of the moving average and by tenth of its correlation with the close.
WITH bars AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY fetched_on DESC) = 1
), l AS (SELECT max(time) AS a FROM daily_bars),
dates AS (SELECT DISTINCT time AS d FROM bars, l WHERE time BETWEEN a - 364 AND a),
ex AS (SELECT dates.d, b.ticker, b.time, b.close FROM dates JOIN bars b ON b.time BETWEEN dates.d - 90 AND dates.d),
avgd AS (
    SELECT d, ticker, close, 5 AS n, avg(close) OVER (PARTITION BY d, ticker ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma FROM ex
    UNION ALL
    SELECT d, ticker, close, 10, avg(close) OVER (PARTITION BY d, ticker ORDER BY time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) FROM ex
    UNION ALL
    SELECT d, ticker, close, 20, avg(close) OVER (PARTITION BY d, ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) FROM ex
    UNION ALL
    SELECT d, ticker, close, 50, avg(close) OVER (PARTITION BY d, ticker ORDER BY time ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) FROM ex
), stats AS (
    SELECT d, ticker, n, CASE WHEN regr_sxx(ma, close) * regr_syy(ma, close) > 0
                              THEN round(regr_sxy(ma, close) / sqrt(regr_sxx(ma, close) * regr_syy(ma, close)), 6) END AS r
    FROM avgd GROUP BY ALL
), c AS (
    SELECT ticker, time, close, row_number() OVER (PARTITION BY ticker ORDER BY time) AS k FROM bars WHERE close IS NOT NULL
), e AS (
    SELECT s.n, s.r, s.ticker, c.close AS entry_close, c.k FROM stats s ASOF JOIN c ON s.ticker = c.ticker AND s.d >= c.time WHERE s.r IS NOT NULL
), f AS (
    SELECT e.n, least(floor(e.r::DECIMAL(8, 6) * 10), 9)::INT AS band, CASE WHEN entry_close <> 0 THEN x.close / entry_close - 1 END AS fwd_ret
    FROM e LEFT JOIN c x ON x.ticker = e.ticker AND x.k = e.k + 20
)
SELECT n, band, count(*) AS n_cases, count(fwd_ret) AS n_complete, count(*) FILTER (fwd_ret > 0) AS n_winners, avg(fwd_ret) AS avg_fwd_ret
FROM f GROUP BY n, band
