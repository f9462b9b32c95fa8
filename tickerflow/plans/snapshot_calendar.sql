-- Date offsets and file labels per run date.
SELECT DISTINCT fetched_on AS run_date, CAST(fetched_on - INTERVAL 365 DAY AS DATE) AS year_start,
       CAST(fetched_on - INTERVAL 90 DAY AS DATE) AS screen_start, CAST(fetched_on - INTERVAL 1 DAY AS DATE) AS expire_date,
       '2023_data_' || strftime(fetched_on, '%Y%m%d') || '.csv' AS history_file,
       'stock_' || strftime(fetched_on, '%Y-%m-%d') || '.csv' AS daily_file
FROM daily_bars
