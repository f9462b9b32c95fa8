-- One-hour OHLCV bars per ticker from deduplicated trades, UTC hours.
WITH ticks AS (SELECT DISTINCT * FROM trade_ticks)
SELECT ticker, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS bar_start,
       first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close, sum(size) AS volume, count(*) AS n_trades
FROM ticks GROUP BY ALL
