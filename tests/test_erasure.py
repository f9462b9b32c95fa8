"""Erasing subscribers who left: all their rows go, all others stay, and a crash loses neither rows nor log entries."""

import uuid

import pytest

from tickerflow.operators import erasure
from tickerflow.operators.storage import ensure_database
from tickerflow.session import work_dir

# Made-up rows: subscriber 1 left, 2 is blocked, 3 is active and 9 is unknown.
ROWS = {
    "subscribers": ("subscriber_id BIGINT, status STRING", [(1, "left"), (2, "blocked"), (3, "active")]),
    "subscriptions": ("subscription_id BIGINT, subscriber_id BIGINT", [(1, 1), (2, 1), (3, 3), (4, 9)]),
    "watchlists": ("watchlist_id BIGINT, subscriber_id BIGINT", [(1, 1)]),
    "alert_outbox": ("alert_id BIGINT, subscriber_id BIGINT", [(10, 1), (10, 1), (11, 3), (11, 3)]),
    "alert_sends": ("alert_id BIGINT, status STRING", [(10, "failed"), (10, "sent"), (11, "sent"), (12, None)]),
}
LOG = [("alert_outbox", 1, 2), ("alert_sends", 1, 2), ("subscribers", 1, 1), ("subscriptions", 1, 2), ("watchlists", 1, 1)]
KEPT = {
    "subscribers": [(2, "blocked"), (3, "active")], "subscriptions": [(3, 3), (4, 9)], "watchlists": [],
    "alert_outbox": [(11, 3), (11, 3)], "alert_sends": [(11, "sent"), (12, None)],
}


@pytest.fixture
def database(spark):
    name = f"erasure_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, work_dir(spark, "erasure_test"))
    for table, (schema, rows) in ROWS.items():
        erasure.write_version(spark.createDataFrame(rows, schema).coalesce(1), name, table, 0)
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _check(spark, database):
    assert sorted(map(tuple, erasure.erase_left_subscribers(spark, database).collect())) == LOG
    for table, kept in KEPT.items():
        assert sorted(map(tuple, spark.table(f"{database}.{table}").drop("version").collect())) == kept, table


def test_a_second_run_removes_and_writes_nothing(spark, database, monkeypatch):
    _check(spark, database)
    folder = spark.catalog.getDatabase(database).locationUri
    assert spark.read.parquet(f"{folder}/subscribers-*").count() == 2, "the old files are gone as well"
    monkeypatch.setattr(erasure, "write_version", None)
    _check(spark, database)


@pytest.mark.parametrize(("at", "stored"), [("alert_sends", True), ("alert_outbox", False), ("subscribers", True)])
def test_a_run_after_a_crash_finishes_the_work(spark, database, monkeypatch, at, stored):
    write = erasure.write_version

    def failing(rows, database, name, version):
        if name != at or stored:
            write(rows, database, name, version)
        if name == at:
            raise RuntimeError("made up for the test")

    monkeypatch.setattr(erasure, "write_version", failing)
    with pytest.raises(RuntimeError):
        erasure.erase_left_subscribers(spark, database)
    monkeypatch.undo()
    _check(spark, database)
