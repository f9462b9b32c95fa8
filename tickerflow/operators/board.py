"""Indicator-board operators: watchlist scans, Buy signals, streaks and alerts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.text import alert_text, explode_watchlists
from tickerflow.functions.timecols import utc_month
from tickerflow.sources.tables import BOARD_COLUMNS


def dedup_board(board: DataFrame) -> DataFrame:
    """One row per (snapshot_ts, board_pos): such rows are copies, so a distinct suffices."""
    return board.distinct()


def is_buy(label: str = "macd_signal") -> Column:
    """The label is exactly 'Buy' (case and spaces matter; null is not Buy)."""
    return F.coalesce(F.col(label) == F.lit("Buy"), F.lit(False))


def watch_position(items: list[str], ticker: str = "ticker") -> Column:
    """1-based position of the ticker in a literal watchlist, or null when absent."""
    pos = F.array_position(F.array(*[F.lit(t) for t in items]), F.col(ticker)).cast("int")
    return F.when(pos > 0, pos)


def _items(watchlist: str) -> list[str]:
    seen: list[str] = []
    for t in watchlist.split(","):
        if t and t not in seen:
            seen.append(t)
    return seen


def board_scan(board: DataFrame, watchlist: str) -> DataFrame:
    """Board rows of the watchlist's tickers for every snapshot, numbered in watchlist order.

    The watchlist is a literal list, so its filter is pushed into the scan.
    """
    items = _items(watchlist)
    rows = dedup_board(board.where(F.col("ticker").isin(items)).select("snapshot_ts", "board_pos", *BOARD_COLUMNS))
    return rows.select("snapshot_ts", watch_position(items).alias("watch_pos"), *BOARD_COLUMNS)


def has_buy_signal(board: DataFrame) -> DataFrame:
    """Per snapshot: whether any row is labelled Buy, how many are, and the row count."""
    rows = dedup_board(board.select("snapshot_ts", "board_pos", "macd_signal"))
    return rows.groupBy("snapshot_ts").agg(
        (F.count_if(is_buy()) > 0).alias("has_buy"),
        F.count_if(is_buy()).alias("n_buy"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def first_per_group(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The first row of each group by the given order.

    A row_number filter that Spark plans with a group limit before the
    shuffle, so each task forwards at most one row per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_buy(board: DataFrame) -> DataFrame:
    """Per snapshot, the Buy row with the smallest board position."""
    buys = dedup_board(board.select("snapshot_ts", "board_pos", "ticker", "price", "macd_signal")).where(is_buy())
    return first_per_group(buys, ["snapshot_ts"], ["board_pos"])


def hourly_buy_alerts(board: DataFrame, watchlist: str) -> DataFrame:
    """Per snapshot, the first watchlist row labelled Buy, with its alert sentence."""
    items = _items(watchlist)
    rows = board.where(F.col("ticker").isin(items)).select("snapshot_ts", "board_pos", "ticker", "price", "macd_signal")
    buys = dedup_board(rows).where(is_buy())
    first = first_per_group(buys, ["snapshot_ts"], ["board_pos"])
    return first.select(
        "snapshot_ts", "ticker", "price", "macd_signal", alert_text("ticker", "price", "macd_signal").alias("alert_text")
    )


def buy_signal_streaks(board: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots of a ticker that all carry the Buy label.

    Gaps and islands: the difference of two row numbers is constant along a
    run. Each ticker's rows are bounded by the number of snapshots.
    """
    rows = dedup_board(board.select("snapshot_ts", "board_pos", "ticker", "macd_signal"))
    per = rows.groupBy("ticker", "snapshot_ts").agg(F.bool_and(is_buy()).alias("_buy"))
    w_all = Window.partitionBy("ticker").orderBy("snapshot_ts")
    w_kind = Window.partitionBy("ticker", "_buy").orderBy("snapshot_ts")
    runs = per.withColumn("_grp", F.row_number().over(w_all) - F.row_number().over(w_kind)).where("_buy")
    return runs.groupBy("ticker", "_grp").agg(
        F.min("snapshot_ts").alias("start_ts"), F.max("snapshot_ts").alias("end_ts"), F.count(F.lit(1)).alias("n_snapshots")
    ).drop("_grp")


def watchlist_items(watchlists: DataFrame) -> DataFrame:
    """Saved watchlists as clean (watchlist_id, subscriber_id, ticker, position) rows."""
    return explode_watchlists(watchlists.select("watchlist_id", "subscriber_id", "tickers")).select(
        "watchlist_id", "subscriber_id", "ticker", "position"
    )


def watchlist_expand(watchlists: DataFrame, listings: DataFrame) -> DataFrame:
    """Each watchlist's clean tickers with their position and whether the ticker is listed."""
    listed = listings.select("ticker").distinct().withColumn("listed", F.lit(True))
    items = watchlist_items(watchlists)
    return items.join(listed, "ticker", "left").select(
        "watchlist_id", "ticker", "subscriber_id", "position", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def _first_buys() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The step for one block; an inner function, so that workers don't need this package installed."""

    def first_buys(items: pa.Table, buys: pa.Table) -> pa.Table:
        """For every list of a block and every snapshot of a month, the Buy whose item comes first in the list."""
        tickers = pc.unique(buys["ticker"])
        items = items.filter(pc.is_in(items["ticker"], value_set=tickers))
        codes = lambda column: column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        place = lambda column: pc.index_in(column, value_set=tickers).to_numpy()
        lists, snapshots, wanted = codes(items["watchlist_id"]), codes(buys["snapshot"]), place(items["ticker"])
        buy = np.full((len(tickers), snapshots.max(initial=-1) + 1), -1)
        buy[place(buys["ticker"]), snapshots] = np.arange(len(buys))
        # The last items of all lists go first, so that those before them replace them.
        order = np.lexsort((items["position"].to_numpy(), lists))
        ranks = np.arange(len(order)) - np.searchsorted(lists[order], lists[order])
        order = order[np.argsort(ranks, kind="stable")]
        first = np.full((lists.max(initial=-1) + 1, buy.shape[1]), -1)
        for same_rank in reversed(np.split(order, np.cumsum(np.bincount(ranks))[:-1])):
            hit = buy[wanted[same_rank]] >= 0
            first[lists[same_rank]] = np.where(hit, same_rank[:, None], first[lists[same_rank]])
        found = np.nonzero(first >= 0)
        item = first[found]
        out = items.select(["watchlist_id", "subscriber_id", "ticker", "position"]).take(item)
        bought = buys.select(["snapshot", "price"]).take(buy[wanted[item], found[1]])
        return pa.table({c: (out if c in out.column_names else bought)[c] for c in ["watchlist_id", "subscriber_id", "snapshot", "ticker", "price", "position"]})

    return first_buys


def watchlist_buy_alerts(watchlists: DataFrame, board: DataFrame, lists_per_block: int = 10_000) -> DataFrame:
    """Per saved watchlist and snapshot, the Buy ticker that comes first in the watchlist's order.

    Nearly every list has a Buy in nearly every snapshot, so there are far more alerts than lists and board rows.
    Only those two are shuffled: each block of lists meets each month of Buys, and its alerts are made there.
    """
    buys = dedup_board(board.select("snapshot_ts", "board_pos", "ticker", "price", "macd_signal")).where(is_buy())
    buys = buys.where(F.col("ticker").isNotNull()).groupBy("snapshot_ts", "ticker").agg(F.min_by("price", "board_pos").alias("price"))
    buys = buys.select(utc_month("snapshot_ts").alias("month"), F.unix_micros("snapshot_ts").alias("snapshot"), "ticker", "price")
    blocks = watchlists.agg(F.ceil((F.count(F.lit(1)) + 1) / lists_per_block).cast("int")).scalar()
    items = watchlist_items(watchlists).withColumn("block", F.pmod(F.hash("watchlist_id"), blocks))
    months = board.agg(F.collect_set(F.struct(utc_month("snapshot_ts").alias("month")))).scalar()
    items = items.select("*", F.inline(months)).groupBy("block", "month")
    buys = buys.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).groupBy("block", "month")
    first = items.cogroup(buys).applyInArrow(
        _first_buys(), "watchlist_id long, subscriber_id long, snapshot long, ticker string, price double, position int"
    )
    return first.select("watchlist_id", "subscriber_id", F.timestamp_micros("snapshot").alias("snapshot_ts"), "ticker", "price", "position")
