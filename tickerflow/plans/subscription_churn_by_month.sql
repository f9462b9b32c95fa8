-- Per ticker and UTC month with a subscription created or cancelled: created, cancelled, live at month end.
WITH s AS (
    SELECT upper(trim(ticker)) AS t, created_at AT TIME ZONE 'UTC' AS c, cancelled_at AT TIME ZONE 'UTC' AS x
    FROM subscriptions
),
months AS (
    SELECT t, CAST(date_trunc('month', c) AS DATE) AS m FROM s
    UNION
    SELECT t, CAST(date_trunc('month', x) AS DATE) FROM s WHERE x IS NOT NULL
)
SELECT months.t AS ticker, months.m AS month,
       (SELECT count(*) FROM s WHERE s.t = months.t AND CAST(date_trunc('month', c) AS DATE) = months.m) AS n_created,
       (SELECT count(*) FROM s WHERE s.t = months.t AND CAST(date_trunc('month', x) AS DATE) = months.m) AS n_cancelled,
       (SELECT count(*) FROM s WHERE s.t = months.t AND c < months.m + INTERVAL 1 MONTH
            AND (x IS NULL OR x >= months.m + INTERVAL 1 MONTH)) AS n_live_at_month_end
FROM months
