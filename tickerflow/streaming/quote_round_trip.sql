-- The quote table after publishing every distinct depth snapshot and reading the messages back.
SELECT DISTINCT ticker, captured_at, reference_price, matched_price, matched_volume FROM depth_quotes
