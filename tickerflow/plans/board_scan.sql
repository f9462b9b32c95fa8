-- Board rows of the default watchlist for every snapshot.
WITH board AS (SELECT DISTINCT * FROM board_rows)
SELECT snapshot_ts, CAST(list_position(['TLN', 'KVB', 'DMR', 'QAC', 'HXQ', 'BZS'], ticker) AS INTEGER) AS watch_pos,
       ticker, price, volume_vs_5d_avg, trading_pace, net_volume, net_volume_pct, rsi, macd_hist, macd_signal,
       technical_signal, moving_average_signal, ma20, ma50, ma100, session
FROM board WHERE ticker IN ('TLN', 'KVB', 'DMR', 'QAC', 'HXQ', 'BZS')
