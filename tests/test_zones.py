"""Jobs that derive days, hours and months from instants give the same rows in any session time zone."""

import math

import pytest

from tickerflow.plans import alert_jobs, daily_jobs, market_jobs, screen_jobs

JOBS = [
    market_jobs.daily_vwap, market_jobs.latest_quotes, market_jobs.decode_messages, market_jobs.late_tick_report,
    screen_jobs.hourly_bars_from_ticks, alert_jobs.approx_subscriber_counts, alert_jobs.subscription_churn_by_month,
    daily_jobs.snapshot_calendar,
]


def _rows(df):
    out = [tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r) for r in df.collect()]
    return sorted(map(repr, out))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, sf_tiny, job):
    zone = spark.conf.get("spark.sql.session.timeZone")
    expect = _rows(job(spark, sf_tiny))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert _rows(job(spark, sf_tiny)) == expect
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
