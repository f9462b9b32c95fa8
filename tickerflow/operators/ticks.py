"""Trade-tick aggregates: VWAP, net volume, session split, arrival lag, size quantiles, top turnover.

Every job first drops replayed trades with a hash distinct over trade_id and
the columns it needs, then aggregates by (ticker, day) or (day) with partial
aggregation in the map tasks, so a hot ticker or a busy day costs one row
per task in the shuffle rather than all its trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.timecols import MICROS_PER_MINUTE, MICROS_PER_SECOND, exchange_day, trade_order_key, truncate_utc
from tickerflow.operators.bars import dedup_ticks, whole_periods


def _daily(ticks: DataFrame, *cols: str) -> DataFrame:
    return dedup_ticks(ticks, "ticker", "ts", *cols).withColumn("day", exchange_day("ts"))


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Trade count, volume, turnover and volume-weighted price per ticker and day."""
    t = _daily(ticks, "price", "size")
    return t.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("turnover"),
    ).withColumn("vwap", F.try_divide(F.col("turnover"), F.col("volume")))


def net_volume_by_day(ticks: DataFrame) -> DataFrame:
    """Buy, sell and net volume per ticker and day over sided trades with a size."""
    sided = ticks.where(F.col("side").isin("B", "S") & F.col("size").isNotNull())
    t = _daily(sided, "side", "size")
    buy = F.sum(F.when(F.col("side") == "B", F.col("size")).otherwise(F.lit(0.0)))
    sell = F.sum(F.when(F.col("side") == "S", F.col("size")).otherwise(F.lit(0.0)))
    out = t.groupBy("ticker", "day").agg(buy.alias("buy_volume"), sell.alias("sell_volume"))
    net = F.col("buy_volume") - F.col("sell_volume")
    return out.withColumn("net_volume", net).withColumn(
        "net_volume_pct", F.try_divide(100 * net, F.col("buy_volume") + F.col("sell_volume"))
    )


def session_volume_split(ticks: DataFrame) -> DataFrame:
    """Volume and trades per ticker, day and session, with the session's share of the day."""
    t = _daily(ticks, "session", "size")
    per = t.groupBy("ticker", "day", "session").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("size").alias("volume")
    )
    day_total = F.sum("volume").over(Window.partitionBy("ticker", "day"))
    return per.withColumn("share", F.try_divide(F.col("volume"), day_total))


def late_tick_report(ticks: DataFrame) -> DataFrame:
    """Per trading day: trades, trades over a minute and over an hour late, and the worst lag."""
    t = dedup_ticks(ticks, "ts", "recv_ts").withColumn("day", exchange_day("ts"))
    lag = F.unix_micros("recv_ts") - F.unix_micros("ts")
    return t.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(lag > 60 * MICROS_PER_SECOND).alias("n_late_minute"),
        F.count_if(lag > 3600 * MICROS_PER_SECOND).alias("n_late_hour"),
        (F.max(lag) / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_seconds"),
    )


def approx_trade_size_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of trade size per ticker and day.

    percentile_approx keeps a bounded sketch per group (rank error about
    1/accuracy of n) and returns sizes that occur in the data.
    """
    t = _daily(ticks.where(F.col("size").isNotNull()), "size")
    return t.groupBy("ticker", "day").agg(
        F.count("size").alias("n"),
        F.percentile_approx("size", 0.5, accuracy).alias("p50"),
        F.percentile_approx("size", 0.95, accuracy).alias("p95"),
    )


def top_turnover_tickers(ticks: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the highest traded value each day (the limit is the report)."""
    t = _daily(ticks, "price", "size")
    per = t.groupBy("day", "ticker").agg(F.sum(F.col("price") * F.col("size")).alias("turnover"))
    w = Window.partitionBy("day").orderBy(F.col("turnover").desc_nulls_last(), F.col("ticker"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "ticker", "turnover"
    )


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Last trade of each ticker on the latest trading day, with the previous day's last price.

    One aggregate per (ticker, day) keeps each day's last trade, so the
    per-ticker window only sees one row per trading day. Replayed trades can't
    change it, so they aren't dropped first.
    """
    t = ticks.withColumns({"day": exchange_day("ts"), "_k": trade_order_key()})
    last = t.groupBy("ticker", "day").agg(
        F.max_by("price", "_k").alias("matched_price"),
        F.max_by("size", "_k").alias("matched_volume"),
        F.max_by("ts", "_k").alias("last_ts"),
    )
    # The latest trading day does not depend on replays: take it from the raw ts column.
    latest_day = ticks.agg(F.max(exchange_day("ts"))).scalar()
    w = Window.partitionBy("ticker").orderBy("day")
    return (
        last.withColumn("reference_price", F.lag("matched_price").over(w))
        .where(F.col("day") == latest_day)
        .select("ticker", "matched_price", "matched_volume", "last_ts", "reference_price")
    )


def trading_bursts(ticks: DataFrame, idle_minutes: int = 5, min_trades: int = 5) -> DataFrame:
    """Runs of continuous trading per ticker, ended by `idle_minutes` without a trade, with `min_trades` at least.

    Trades inside one stretch of that length always belong to one run. So trades are first summed up by
    stretch, and only the stretches of a ticker, which the calendar bounds, are put in order.
    """
    idle = idle_minutes * MICROS_PER_MINUTE
    t = dedup_ticks(ticks.where(F.col("session") == "LO"), "ticker", "ts", "price", "size")
    t = whole_periods(t, truncate_utc("ts", idle), "_stretch").withColumn("_k", trade_order_key())
    stretches = t.groupBy("ticker", "_stretch").agg(
        F.min("ts").alias("burst_start"),
        F.max("ts").alias("burst_end"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("size").alias("volume"),
        F.min_by("price", "_k").alias("first_price"),
        F.max_by("price", "_k").alias("last_price"),
    )
    w = Window.partitionBy("ticker").orderBy("_stretch")
    apart = lambda end, start: F.coalesce(F.unix_micros(start) - F.unix_micros(end) >= idle, F.lit(True))
    runs = stretches.withColumns({
        "_new": apart(F.lag("burst_end").over(w), F.col("burst_start")),
        "_last": apart(F.col("burst_end"), F.lead("burst_start").over(w)),
    }).withColumn("_run", F.count_if("_new").over(w))
    # Most runs are a few trades inside one stretch: they are no bursts and needn't be grouped.
    runs = runs.where(~(F.col("_new") & F.col("_last") & (F.col("n_trades") < min_trades)))
    bursts = runs.groupBy("ticker", "_run").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("n_trades").alias("n_trades"),
        F.sum("volume").alias("volume"),
        F.min_by("first_price", "_stretch").alias("first_price"),
        F.max_by("last_price", "_stretch").alias("last_price"),
    )
    return bursts.where(F.col("n_trades") >= min_trades).drop("_run")


def turnover_totals(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Trades, tickers, volume and turnover by exchange, kind and day, with the totals over any of the three.

    Null stands for all values of a column. Trades are summed up by ticker and day before they meet the
    listing, so the eight groupings only see one row for each ticker and day.
    """
    traded = _daily(ticks, "price", "size").groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("turnover"),
    )
    unlisted = F.lit("unlisted")
    placed = traded.join(listings.select("ticker", "exchange", "kind"), "ticker", "left").withColumns(
        {"exchange": F.coalesce("exchange", unlisted), "kind": F.coalesce("kind", unlisted)}
    )
    return placed.cube("exchange", "kind", "day").agg(
        F.sum("n_trades").alias("n_trades"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )
