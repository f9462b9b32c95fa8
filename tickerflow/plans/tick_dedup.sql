-- One row per trade id.
SELECT DISTINCT trade_id, ticker, ts, price, size, side, session, recv_ts FROM trade_ticks
