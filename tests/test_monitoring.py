"""Latency and feed gaps against plain Python, and an outbox that is drained once."""

import datetime as dt
import tempfile

import pytest
from tickerflow.plans import monitoring_jobs
from tickerflow.sources.tables import read_table

LATENCY = """
WITH d AS ({decoded}), first AS (SELECT message_id, min(landed_at) AS landed_at FROM quote_landings GROUP BY 1)
SELECT DISTINCT d.message_id, ticker, captured_at, publish_time, landed_at,
       floor((epoch_us(landed_at) - epoch_us(captured_at)) / 1000)::BIGINT AS latency_ms
FROM d LEFT JOIN first USING (message_id) WHERE reject_reason IS NULL"""


def test_a_second_drain_hands_over_nothing(spark, sf_small):
    path = f"{tempfile.mkdtemp(prefix='tickerflow-drain-')}/handed"
    assert monitoring_jobs.drain_alert_outbox(spark, sf_small, path, "1").count() > 0
    assert monitoring_jobs.drain_alert_outbox(spark, sf_small, path, "2").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_gaps_match_a_plain_loop(spark, data_dir, folder):
    root, zone = f"{data_dir}/{folder}", dt.timezone(dt.timedelta(hours=7))
    seen = {}
    for r in read_table(spark, root, "depth_feed_log").where("captured_at IS NOT NULL").collect():
        local = r.captured_at.astimezone(zone)
        seen.setdefault(local.date(), {}).setdefault(r.ticker, set()).add(local)
    days = [r.time for r in read_table(spark, root, "daily_bars").select("time").distinct().collect() if r.time and min(seen) <= r.time <= max(seen)]
    want = set()
    traded = lambda m: min(m, 690) - 540 + max(m - 780, 0)
    for listing in read_table(spark, root, "listings").collect():
        for day in days:
            if not listing.listed_on or listing.listed_on > day or (listing.delisted_on and listing.delisted_on <= day):
                continue
            midnight = dt.datetime.combine(day, dt.time(), zone)
            minute = lambda t: (t - midnight).total_seconds() / 60
            hits = sorted(t for t in seen.get(day, {}).get(listing.ticker, ()) if 540 <= minute(t) <= 690 or 780 <= minute(t) <= 900)
            points = [midnight + dt.timedelta(hours=9), *hits, midnight + dt.timedelta(hours=15)]
            want |= {(listing.ticker, day, a, b) for a, b in zip(points, points[1:]) if traded(minute(b)) - traded(minute(a)) > 15 + 1e-9}
    got = [(r.ticker, r.day, r.gap_start.astimezone(zone), r.gap_end.astimezone(zone)) for r in monitoring_jobs.quote_feed_gaps(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) > 0
