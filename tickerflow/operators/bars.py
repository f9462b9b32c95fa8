"""Daily and intraday bars: deduplicating fetched bars and building bars from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.timecols import exchange_day, trade_order_key, utc_hour, utc_minute
from tickerflow.sources.tables import BAR_COLUMNS

_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def latest_fetch_bars(daily_bars: DataFrame) -> DataFrame:
    """One bar per (ticker, time): the row of the latest fetch; repeated rows count once.

    A hash aggregate with a partial (map-side) step, so repeated rows and
    older fetches collapse before the shuffle, however many copies there are.
    Rows equal in (ticker, time, fetched_on) are copies, so taking each value
    column by the latest fetched_on picks one consistent row.
    """
    return daily_bars.groupBy("ticker", "time").agg(
        *[F.max_by(c, "fetched_on").alias(c) for c in _VALUE_COLUMNS],
        F.max("fetched_on").alias("fetched_on"),
    ).select(*BAR_COLUMNS, "fetched_on")


def closes(daily_bars: DataFrame) -> DataFrame:
    """Deduplicated bars with a close: the series every indicator runs on."""
    return latest_fetch_bars(daily_bars).where(F.col("close").isNotNull())


def dedup_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Drop replayed trades: one row per trade_id, keeping the given columns.

    Rows equal in trade_id are copies, so a distinct over trade_id plus the
    needed columns is the same as deduplicating by trade_id. It plans as a
    hash aggregate with a partial step in every map task (no sort), so even
    a trade replayed many times sends at most one copy per task across the
    shuffle. With no columns given, every column is kept.
    """
    if columns:
        ticks = ticks.select("trade_id", *[c for c in columns if c != "trade_id"])
    return ticks.distinct()


def whole_periods(ticks: DataFrame, period: Column, name: str) -> DataFrame:
    """Bring the trades of each ticker and short period into one task, to be summed up there.

    A few minutes hold few trades of a ticker. Summed up per task first, they would give nearly one row for each
    trade, and that row is larger than the trade, in memory and in the shuffle.
    """
    return ticks.withColumn(name, period).repartition("ticker", name)


def _ohlcv(period: Column, name: str, ticks: DataFrame, with_count: bool, short: bool = False) -> DataFrame:
    order = trade_order_key()
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_trades"))
    trades = dedup_ticks(ticks, "ticker", "ts", "price", "size")
    trades = whole_periods(trades, period, name) if short else trades.withColumn(name, period)
    return trades.groupBy("ticker", name).agg(*aggs)


def closes_from_ticks(ticks: DataFrame, period: Column, name: str) -> DataFrame:
    """Last price per ticker and period, where only the close of a bar is needed.

    A replayed trade can't change which trade is last, so no trade is shuffled
    to drop it: each task sends one row per ticker and period.
    """
    return ticks.withColumn(name, period).groupBy("ticker", name).agg(F.max_by("price", trade_order_key()).alias("close"))


def bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily OHLCV bars per ticker and exchange-local trading day.

    Trades of a day are ordered by (ts, trade_id); open and close come from
    min_by / max_by on that order, so the result ignores arrival order. The
    second aggregate is partial per task, so a hot ticker costs one row per
    task in the shuffle rather than all its trades.
    """
    bars = _ohlcv(exchange_day("ts"), "time", ticks, with_count=False)
    return bars.select(*BAR_COLUMNS)


def hourly_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """One-hour OHLCV bars per ticker, hours aligned to UTC, with the trade count."""
    bars = _ohlcv(utc_hour("ts"), "bar_start", ticks, with_count=True)
    return bars.select("ticker", "bar_start", "open", "high", "low", "close", "volume", "n_trades")


def minute_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per ticker (the batch form of the intraday bar stream)."""
    bars = _ohlcv(utc_minute("ts"), "bar_start", ticks, with_count=True, short=True)
    return bars.select("ticker", "bar_start", "open", "high", "low", "close", "volume", "n_trades")


def bar_versions(ticks: DataFrame) -> DataFrame:
    """Every daily bar as it was known at the end of each day (UTC+7) on which trades of it arrived.

    Trades are summed up by arrival day first, so the running values only see one row for each day on which a
    bar changed.
    """
    order = trade_order_key()
    t = dedup_ticks(ticks, "ticker", "ts", "price", "size", "recv_ts").withColumns({"time": exchange_day("ts"), "known_on": exchange_day("recv_ts"), "_k": order})
    arrived = t.groupBy("ticker", "time", "known_on").agg(
        F.min("_k").alias("_first"),
        F.max("_k").alias("_last"),
        F.min_by("price", "_k").alias("_open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_k").alias("_close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )
    so_far = Window.partitionBy("ticker", "time").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select(
        "ticker", "time", "known_on", F.min_by("_open", "_first").over(so_far).alias("open"), F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"), F.max_by("_close", "_last").over(so_far).alias("close"),
        F.sum("volume").over(so_far).alias("volume"), F.sum("n_trades").over(so_far).alias("n_trades"),
    )
