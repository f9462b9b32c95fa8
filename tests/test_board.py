import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from tickerflow.functions.text import explode_watchlists
from tickerflow.operators import board
from tickerflow.sources.tables import TABLE_SCHEMAS

SNAP = dt.datetime(2025, 11, 14, 3, 0, tzinfo=dt.timezone.utc)


def _board(spark, rows):
    fields = [f.name for f in TABLE_SCHEMAS["board_rows"].fields]
    full = []
    for snap, pos, ticker, price, label in rows:
        r = dict.fromkeys(fields)
        r.update(snapshot_ts=snap, board_pos=pos, ticker=ticker, price=price, macd_signal=label, fetched_at=snap)
        full.append(tuple(r[f] for f in fields))
    return spark.createDataFrame(full, TABLE_SCHEMAS["board_rows"])


def test_first_exact_buy_alerts(spark):
    rows = [(SNAP, 1, "TLN", 1.0, "Sell"), (SNAP, 2, "KVB", 2.0, "buy"), (SNAP, 3, "DMR", 3.0, None),
            (SNAP, 4, "QAC", 44000.0, "Buy"), (SNAP, 5, "HXQ", 5.0, "Buy"), (SNAP, 5, "HXQ", 5.0, "Buy")]
    out = board.hourly_buy_alerts(_board(spark, rows), "TLN,KVB,DMR,QAC,HXQ,BZS").collect()
    assert len(out) == 1 and out[0]["ticker"] == "QAC"
    assert out[0]["alert_text"] == "`The 'QAC' is good to buy at price 44000.0 - MACD signal: Buy`"


def test_no_buy_no_alert_and_nan_price(spark):
    later = SNAP + dt.timedelta(hours=1)
    rows = [(SNAP, 1, "TLN", 1.0, " Buy"), (later, 1, "TLN", None, "Buy")]
    out = board.hourly_buy_alerts(_board(spark, rows), "TLN").collect()
    assert [(r["snapshot_ts"], r["alert_text"]) for r in out] == [
        (later.replace(tzinfo=None), "`The 'TLN' is good to buy at price nan - MACD signal: Buy`")
    ]


def test_has_buy_counts_after_dedup(spark):
    rows = [(SNAP, 1, "A", 1.0, "Buy"), (SNAP, 1, "A", 1.0, "Buy"), (SNAP, 2, "B", 1.0, "")]
    (r,) = board.has_buy_signal(_board(spark, rows)).collect()
    assert (r["has_buy"], r["n_buy"], r["n_rows"]) == (True, 1, 2)


def test_streaks_break_on_other_labels(spark):
    hours = [SNAP + dt.timedelta(hours=h) for h in range(5)]
    labels = ["Buy", "Buy", "Neutral", "Buy", None]
    rows = [(h, 1, "A", 1.0, lab) for h, lab in zip(hours, labels)]
    out = sorted((r["n_snapshots"], r["start_ts"]) for r in board.buy_signal_streaks(_board(spark, rows)).collect())
    assert out == [(1, hours[3].replace(tzinfo=None)), (2, hours[0].replace(tzinfo=None))]


def test_watchlist_parsing(spark):
    # Made-up saved lists as a person might type them.
    lists = spark.createDataFrame(
        [(1, " kvb, TLN,,kvb , ,dmr,"), (2, ""), (3, " , ")], "watchlist_id long, tickers string"
    )
    out = explode_watchlists(lists).select("watchlist_id", "ticker", "position").orderBy("watchlist_id", "position")
    assert [tuple(r) for r in out.collect()] == [(1, "KVB", 1), (1, "TLN", 2), (1, "DMR", 3)]


def test_watchlist_buy_alerts_use_list_order(spark):
    lists = spark.createDataFrame([(7, 70, "B,A"), (8, 80, "A")], "watchlist_id long, subscriber_id long, tickers string")
    lists = lists.withColumn("name", F.lit("x")).withColumn("updated_at", F.current_timestamp())
    rows = [(SNAP, 1, "A", 1.0, "Buy"), (SNAP, 2, "B", 2.0, "Buy")]
    out = {r["watchlist_id"]: (r["ticker"], r["position"]) for r in board.watchlist_buy_alerts(lists, _board(spark, rows)).collect()}
    assert out == {7: ("B", 1), 8: ("A", 1)}


def test_alert_volume_counts_zero_for_quiet_snapshots(spark):
    from tickerflow.operators.subscribers import alert_volume

    later = SNAP + dt.timedelta(hours=1)
    snaps = spark.createDataFrame([(SNAP,), (later,)], "snapshot_ts timestamp")
    alerts = spark.createDataFrame([(SNAP, "QAC")], "snapshot_ts timestamp, ticker string")
    fanout = spark.createDataFrame([(SNAP, 1), (SNAP, 2)], "snapshot_ts timestamp, subscriber_id bigint")
    got = {r["snapshot_ts"]: (r["n_alerts"], r["n_messages"]) for r in alert_volume(snaps, alerts, fanout).collect()}
    assert got == {SNAP.replace(tzinfo=None): (1, 2), later.replace(tzinfo=None): (0, 0)}


def test_watchlist_buy_alerts_are_made_in_blocks_and_not_shuffled(spark):
    # Made-up lists: 7 is stored twice with other tickers, and the later snapshot is in another month.
    lists = spark.createDataFrame(
        [(7, 70, "B,A"), (7, 70, "C,A"), (8, 80, "A, c"), (9, 90, "X")], "watchlist_id long, subscriber_id long, tickers string"
    )
    later = SNAP + dt.timedelta(days=40)
    rows = [(SNAP, 1, "A", 1.0, "Buy"), (SNAP, 2, "B", 2.0, "Sell"), (SNAP, 3, "C", 3.0, "Buy"), (later, 1, "A", 4.0, "Buy"), (later, 2, "B", None, "Buy")]
    expect = {(7, SNAP, "C", 3.0, 1), (7, later, "B", None, 1), (8, SNAP, "A", 1.0, 1), (8, later, "A", 4.0, 1)}
    for size in (1, 10_000):
        out = board.watchlist_buy_alerts(lists, _board(spark, rows), size)
        got = [(r["watchlist_id"], r["snapshot_ts"].replace(tzinfo=SNAP.tzinfo), r["ticker"], r["price"], r["position"]) for r in out.collect()]
        assert len(got) == len(expect) and set(got) == expect
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        out.explain(mode="formatted")
    shuffles = re.findall(r"^\(\d+\) Exchange\s*\nInput.*\[(.*)\]$", text.getvalue(), flags=re.M)
    assert shuffles and not any("watchlist_id" in s and "snapshot" in s for s in shuffles)
