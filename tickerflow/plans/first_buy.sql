-- First Buy row by board position per snapshot.
WITH board AS (SELECT DISTINCT * FROM board_rows)
SELECT snapshot_ts, board_pos, ticker, price, macd_signal FROM board WHERE macd_signal = 'Buy'
QUALIFY row_number() OVER (PARTITION BY snapshot_ts ORDER BY board_pos) = 1
