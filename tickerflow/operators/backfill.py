"""Screen history: the stable-stock screen replayed on every trading date of the last year.

Each bar belongs to the trailing ranges of the (at most days + 1) screen
dates that follow it, so the replay expands every bar to those dates and
runs all screens as one grouped plan keyed by (screen date, ticker). The
expansion is bounded by the range length, not by the data, and there is
no loop over dates. Bars are dealt by ticker before they expand, so the
copies never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.bars import closes, latest_fetch_bars
from tickerflow.operators.screen import anchor_column, correlation_band, pearson, range_bounds


def screen_dates(bars: DataFrame, lookback_days: int = 365, anchor: Column | None = None) -> DataFrame:
    """Distinct bar dates D in [L - lookback_days + 1, L], L the latest bar date (or the given anchor)."""
    anchor = anchor_column(bars) if anchor is None else anchor
    return (
        bars.select(F.col("time").alias("D"))
        .distinct()
        .where(F.col("D").between(F.date_sub(anchor, lookback_days - 1), anchor))
    )


def screen_ranges(daily_bars: DataFrame, days: int = 90, lookback_days: int = 365) -> DataFrame:
    """Every bar of the lookback's trailing ranges, once for each screen date D whose range holds it."""
    bars = latest_fetch_bars(daily_bars).select("ticker", "time", "close")
    # One scalar subquery bounds the bars (pushed into the scan) and gives the anchor.
    start, anchor = range_bounds(daily_bars, lookback_days - 1 + days)
    # The number is explicit: left to AQE, few bars would share one task, which then holds all their copies.
    bars = bars.where(F.col("time") >= start).repartition(bars.sparkSession.sparkContext.defaultParallelism, "ticker")
    # At most lookback_days dates, one row each: a bounded side, safe to broadcast.
    dates = F.broadcast(screen_dates(daily_bars.select("time"), lookback_days, anchor))
    expanded = bars.withColumn("D", F.explode(F.sequence(F.col("time"), F.date_add(F.col("time"), days))))
    return expanded.join(dates, "D", "left_semi")


def screen_backfill(
    daily_bars: DataFrame, days: int = 90, n: int = 20, lo: float = 0.5, hi: float = 0.7, lookback_days: int = 365
) -> DataFrame:
    """The stable-stock screen as it would have run on each trading date of the lookback."""
    w = Window.partitionBy("D", "ticker").orderBy("time").rowsBetween(1 - n, 0)
    averaged = screen_ranges(daily_bars, days, lookback_days).withColumn("ma20", F.avg("close").over(w)).where(F.col("ma20").isNotNull())
    stats = averaged.groupBy("D", "ticker").agg(pearson("ma20", "close").alias("correlation"))
    return correlation_band(stats, lo, hi).select(
        "ticker", F.col("correlation").cast("float").alias("correlation_coefficient"), F.col("D").alias("time")
    )


def screen_forward_returns(
    picks: DataFrame, daily_bars: DataFrame, horizon: int = 20, keep: Sequence[str] = ()
) -> DataFrame:
    """Return of each pick from its entry bar (latest bar at or before the screen date) to horizon bars later.

    The entry bar is an as-of lookup done with one window per ticker over
    the union of bars and picks (no range join); the exit bar is an equi-join
    on bar number. Columns of the picks named in `keep` stay beside their returns.
    """
    numbered = closes(daily_bars).select("ticker", "time", "close").withColumn(
        "k", F.row_number().over(Window.partitionBy("ticker").orderBy("time"))
    )
    marks = picks.select("ticker", "time", *keep).withColumn("close", F.lit(None).cast("double")).withColumn(
        "k", F.lit(None).cast("int")
    )
    both = numbered.withColumn("_pick", F.lit(0)).unionByName(marks.withColumn("_pick", F.lit(1)), allowMissingColumns=True)
    w = Window.partitionBy("ticker").orderBy("time", "_pick").rowsBetween(Window.unboundedPreceding, 0)
    entries = (
        both.withColumn("entry_k", F.last("k", ignorenulls=True).over(w))
        .withColumn("entry_close", F.last("close", ignorenulls=True).over(w))
        .where(F.col("_pick") == 1)
        .select("ticker", "time", "entry_k", "entry_close", *keep)
    )
    exits = numbered.select(
        "ticker", (F.col("k") - horizon).alias("entry_k"), F.col("time").alias("exit_time"), F.col("close").alias("exit_close")
    )
    return entries.join(exits, ["ticker", "entry_k"], "left").select(
        "time", "ticker", "entry_close", "exit_time", "exit_close",
        F.try_divide(F.col("exit_close"), F.col("entry_close")).alias("_r"), *keep,
    ).withColumn("fwd_ret", F.col("_r") - 1).drop("_r")


def membership_changes(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Tickers that entered or left the screen between consecutive screen dates.

    The history is read once: each pick emits itself on its own date and a
    shifted copy on the next screen date, and one grouped pass per
    (date, ticker) sees whether the ticker was there then, before, or both.
    The date list is bounded by the calendar, so it is numbered in one window
    and broadcast.
    """
    pairs = dates.select("D").withColumn("N", F.lead("D").over(Window.orderBy("D")))
    firsts = dates.agg(F.min("D").alias("_first"))
    marks = history.select(F.col("time").alias("D"), "ticker").join(F.broadcast(pairs), "D")
    both = marks.select(
        "ticker",
        F.explode(
            F.array(
                F.struct(F.col("D").alias("time"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                F.struct(F.col("N").alias("time"), F.lit(0).alias("now"), F.lit(1).alias("before")),
            )
        ).alias("m"),
    ).select("ticker", "m.*").where(F.col("time").isNotNull())
    flags = both.groupBy("time", "ticker").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.when((F.col("now") == 1) & (F.col("before") == 0), "entered").when(
        (F.col("now") == 0) & (F.col("before") == 1), "left"
    )
    first_date = firsts.scalar()
    return (
        flags.withColumn("change", change)
        .where(F.col("change").isNotNull() & (F.col("time") > first_date))
        .select("time", "ticker", "change")
    )


def screen_hit_rate(forward: DataFrame) -> DataFrame:
    """Per screen date: picks, picks with a complete forward window, winners, hit rate and mean return."""
    done = F.col("fwd_ret").isNotNull()
    out = forward.groupBy("time").agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.count_if(done).alias("n_complete"),
        F.count_if(F.col("fwd_ret") > 0).alias("n_positive"),
        F.avg("fwd_ret").alias("avg_fwd_ret"),
    )
    return out.withColumn("hit_rate", F.try_divide(F.col("n_positive"), F.col("n_complete")))


def screen_settings_sweep(
    daily_bars: DataFrame, lengths: Sequence[int] = (5, 10, 20, 50), days: int = 90, lookback_days: int = 365, horizon: int = 20
) -> DataFrame:
    """What tickers earned after each screen date, by length n of the average and by tenth of the correlation.

    Every ticker counts on every screen date, whatever its correlation. All lengths share one expansion and one
    sort, and a ticker's forward return is found once for each date, before its lengths part. Band 5 holds
    correlations from 0.5 to under 0.6; a correlation of 1 belongs to band 9.
    """
    by_time = Window.partitionBy("D", "ticker").orderBy("time")
    averages = {f"ma{n}": F.avg("close").over(by_time.rowsBetween(1 - n, 0)) for n in lengths}
    settings = F.array(*(F.struct(F.lit(n).alias("n"), pearson(f"ma{n}", "close").alias("r")) for n in lengths))
    stats = screen_ranges(daily_bars, days, lookback_days).withColumns(averages).groupBy("D", "ticker").agg(settings.alias("settings"))
    cases = stats.withColumnRenamed("D", "time").withColumn("settings", F.filter("settings", lambda s: s.r.isNotNull() & ~F.isnan(s.r)))
    earned = screen_forward_returns(cases.where(F.size("settings") > 0), daily_bars, horizon, keep=["settings"])
    # A decimal keeps the tenths exact.
    band = F.least(F.floor(F.round("r", 6).cast("decimal(8,6)") * 10), F.lit(9)).cast("int")
    return earned.select("fwd_ret", F.inline("settings")).groupBy("n", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count("fwd_ret").alias("n_complete"),
        F.count_if(F.col("fwd_ret") > 0).alias("n_winners"),
        F.avg("fwd_ret").alias("avg_fwd_ret"),
    )
