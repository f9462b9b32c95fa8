import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerflow.operators import extract, storage
from tickerflow.sources.fetch import fetch_by_ticker, split_fetched
from tickerflow.sources.tables import TABLE_SCHEMAS

AS_OF = dt.date(2023, 9, 8)


def _bars(spark, rows):
    return spark.createDataFrame(
        [(t, *([float(p)] * 4), 100.0, tk, f) for t, p, tk, f in rows], TABLE_SCHEMAS["daily_bars"]
    )


def _listings(spark, tickers):
    return spark.createDataFrame(
        [(t, i + 1, "HOSE", "stock", None, "X", "Y", dt.date(2000, 1, 1), None) for i, t in enumerate(tickers)],
        TABLE_SCHEMAS["listings"],
    )


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tickerflow-test-")


def test_history_extract_keeps_both_ends(spark):
    days = [366, 365, 0]
    bars = _bars(spark, [(AS_OF - dt.timedelta(days=d), 10, "AAA", AS_OF) for d in days])
    got = sorted(r["time"] for r in extract.history_extract(bars, _listings(spark, ["AAA"]), AS_OF).collect())
    assert got == [AS_OF - dt.timedelta(days=365), AS_OF]


def test_dated_csv_replaces_only_its_date(spark, scratch):
    root = f"{scratch}/daily"
    a = _bars(spark, [(AS_OF, 1, "A", AS_OF)]).select("time", "open", "high", "low", "close", "volume", "ticker")
    storage.write_dated_csv(a, root, AS_OF)
    storage.write_dated_csv(a, root, AS_OF - dt.timedelta(days=1))
    storage.write_dated_csv(a.withColumn("close", F.lit(5.0)), root, AS_OF)
    assert [r["close"] for r in storage.read_dated_csv(spark, root, AS_OF).collect()] == [5.0]
    assert storage.read_dated_csv(spark, root, AS_OF - dt.timedelta(days=1)).count() == 1


def test_screen_append_doubles_unless_replacing(spark, scratch):
    result = spark.createDataFrame([("A", 0.6, AS_OF)], "ticker string, correlation_coefficient float, time date")
    storage.screen_append(result, f"{scratch}/h")
    storage.screen_append(result, f"{scratch}/h")
    assert spark.read.parquet(f"{scratch}/h").count() == 2
    for _ in range(2):
        storage.screen_append(result, f"{scratch}/r", replace=result.select("time"))
    assert spark.read.parquet(f"{scratch}/r").count() == 1


def test_a_rerun_without_rows_empties_its_date_only(spark, scratch):
    before = AS_OF - dt.timedelta(days=1)
    result = spark.createDataFrame([("A", 0.6, AS_OF), ("B", 0.6, before)], "ticker string, correlation_coefficient float, time date")
    storage.screen_append(result, f"{scratch}/h", replace=result.select("time"))
    storage.screen_append(result.limit(0), f"{scratch}/h", replace=result.where("ticker = 'A'").select("time"))
    assert [r["ticker"] for r in spark.read.schema(result.schema).parquet(f"{scratch}/h").collect()] == ["B"]

    bars = _bars(spark, [(AS_OF, 1, "A", AS_OF)]).drop("fetched_on")
    for day in (AS_OF, before):
        storage.write_dated_csv(bars, f"{scratch}/daily", day)
    storage.write_dated_csv(bars.limit(0), f"{scratch}/daily", AS_OF)
    assert storage.read_dated_csv(spark, f"{scratch}/daily", AS_OF).count() == 0
    assert storage.read_dated_csv(spark, f"{scratch}/daily", before).count() == 1


def test_merge_counts_and_is_repeatable(spark, scratch):
    path = f"{scratch}/bars"
    before = _bars(spark, [(AS_OF, 10, "A", AS_OF), (AS_OF, 20, "B", AS_OF), (dt.date(2020, 1, 2), 5, "C", AS_OF)])
    storage.write_bar_table(before, path)
    newer = AS_OF + dt.timedelta(days=1)
    source = _bars(spark, [(AS_OF, 11, "A", newer), (AS_OF, 11, "A", newer), (newer, 30, "B", newer)])
    assert storage.merge_bars(spark, path, source) == {"inserted": 1, "replaced": 1, "unchanged": 2}
    first = sorted(tuple(r) for r in storage.read_bar_table(spark, path).collect())
    assert storage.merge_bars(spark, path, source) == {"inserted": 0, "replaced": 0, "unchanged": 4}
    assert sorted(tuple(r) for r in storage.read_bar_table(spark, path).collect()) == first
    assert {(r["ticker"], r["close"]) for r in storage.read_bar_table(spark, path).collect()} == {
        ("A", 11.0), ("B", 20.0), ("B", 30.0), ("C", 5.0)
    }


def test_retention_expires_all_old_snapshots_only_after_load(spark, scratch):
    db = f"tf_test_{os.path.basename(scratch).replace('-', '_')}"
    storage.ensure_database(spark, db, scratch + "/db")
    table = f"`{db}`.snaps"
    storage.ensure_snapshot_table(spark, table)
    for d in [3, 1]:
        day = AS_OF - dt.timedelta(days=d)
        storage.write_snapshot(spark, _bars(spark, [(day, 1, "A", day)]), table, day)
    assert storage.expire_snapshots(spark, table, AS_OF, 1) == []  # as_of not loaded: nothing goes
    storage.write_snapshot(spark, _bars(spark, [(AS_OF, 1, "A", AS_OF)]), table, AS_OF)
    assert len(storage.expire_snapshots(spark, table, AS_OF, 1)) == 2
    assert storage.snapshot_dates(spark, table) == [AS_OF]


def test_fetch_isolates_a_failing_ticker(spark):
    def fetch(ticker, start, end):
        if ticker == "BAD":
            raise RuntimeError("feed timeout")
        return pd.DataFrame({"time": [start, end], "open": [1, 2], "high": [1, 2], "low": [1, 2], "close": [1, 2],
                             "volume": [10, 20]})

    fetched = fetch_by_ticker(_listings(spark, ["AAA", "BAD", "CCC"]), fetch, AS_OF - dt.timedelta(days=1), AS_OF, 3)
    bars, errors = split_fetched(fetched)
    assert sorted({r["ticker"] for r in bars.collect()}) == ["AAA", "CCC"] and bars.count() == 4
    assert [(r["ticker"], r["error"]) for r in errors.collect()] == [("BAD", "RuntimeError: feed timeout")]


def test_outbox_appends_each_key_once(spark, scratch):
    ts = dt.datetime(2025, 11, 14, 3, 0)
    schema = "snapshot_ts TIMESTAMP, subscriber_id BIGINT, chat_id BIGINT, alert_text STRING"
    first = spark.createDataFrame([(ts, 1, 10, "a"), (ts, 1, 10, "a"), (ts, 2, 20, "a")], schema)
    path = f"{scratch}/outbox"
    assert storage.append_once(spark, first, path, ["snapshot_ts", "subscriber_id"], "snapshot_ts") == 2
    later = ts + dt.timedelta(hours=1)
    second = spark.createDataFrame([(ts, 2, 20, "a"), (later, 2, 20, "b"), (ts, 3, 30, "a")], schema)
    assert storage.append_once(spark, second, path, ["snapshot_ts", "subscriber_id"], "snapshot_ts") == 2
    assert storage.append_once(spark, second, path, ["snapshot_ts", "subscriber_id"], "snapshot_ts") == 0
    keys = sorted((r["snapshot_ts"], r["subscriber_id"]) for r in spark.read.parquet(path).collect())
    assert keys == [(ts, 1), (ts, 2), (ts, 3), (later, 2)]


def test_alert_fanout_rerun_sends_nothing_twice(spark, sf_small, scratch):
    from tickerflow.plans import alert_jobs

    outbox = f"{scratch}/fanout"
    added = alert_jobs.deliver_alert_fanout(spark, sf_small, outbox)
    assert added > 0
    assert alert_jobs.deliver_alert_fanout(spark, sf_small, outbox) == 0
    sent = spark.read.parquet(outbox)
    assert sent.count() == added == sent.select("snapshot_ts", "subscriber_id").distinct().count()


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_quality_split_keeps_every_input_row(spark, tables, request):
    from tickerflow.operators.analytics import split_bar_quality

    root = request.getfixturevalue(tables)
    bars = spark.read.schema(TABLE_SCHEMAS["daily_bars"]).parquet(f"{root}/daily_bars.parquet")
    clean, quarantine = split_bar_quality(bars)
    both = clean.unionByName(quarantine.drop("reason"))
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, bars.collect()), key=repr)
    assert quarantine.where("reason IS NULL").count() == 0


def test_outbox_days_do_not_follow_the_session_zone(spark, scratch):
    ts = dt.datetime(2025, 11, 14, 23, 30)  # late in the UTC day: the local date differs east of UTC
    schema = "snapshot_ts TIMESTAMP, subscriber_id BIGINT"
    path = f"{scratch}/outbox"
    rows = spark.createDataFrame([(ts, 1)], schema)
    assert storage.append_once(spark, rows, path, ["snapshot_ts", "subscriber_id"], "snapshot_ts") == 1
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        again = spark.createDataFrame([(ts.replace(tzinfo=dt.timezone.utc), 1)], schema)
        assert storage.append_once(spark, again, path, ["snapshot_ts", "subscriber_id"], "snapshot_ts") == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
