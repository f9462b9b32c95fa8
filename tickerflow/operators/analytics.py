"""Daily bar analytics: returns, volatility, breadth, crosses, beta, trend and data checks."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.indicators import board_averages
from tickerflow.operators.screen import anchor_column, pearson
from tickerflow.sources.tables import BAR_COLUMNS



def _by_ticker():
    return Window.partitionBy("ticker").orderBy("time")


def daily_returns(closes: DataFrame) -> DataFrame:
    """Close-to-close simple and log return of every bar; null on a ticker's first bar."""
    prev = F.lag("close").over(_by_ticker())
    ratio = F.try_divide(F.col("close"), F.col("prev_close"))
    return (
        closes.select("ticker", "time", "close")
        .withColumn("prev_close", prev)
        .withColumn("ret", ratio - 1)
        .withColumn("log_ret", F.ln(ratio))
    )


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of the last n log returns, and its annualized value."""
    rets = returns.where(F.col("log_ret").isNotNull())
    frame = _by_ticker().rowsBetween(1 - n, 0)
    return (
        rets.withColumn("_n", F.count("log_ret").over(frame))
        .withColumn("vol20", F.stddev_samp("log_ret").over(frame))
        .where(F.col("_n") == n)
        .select("ticker", "time", "vol20", (F.col("vol20") * F.lit(math.sqrt(periods_per_year))).alias("vol20_annual"))
    )


def market_breadth(returns: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged tickers per date, and the net share advancing."""
    r = returns.where(F.col("prev_close").isNotNull())
    up = F.count_if(F.col("close") > F.col("prev_close"))
    down = F.count_if(F.col("close") < F.col("prev_close"))
    flat = F.count_if(F.col("close") == F.col("prev_close"))
    return r.groupBy("time").agg(
        up.alias("n_up"), down.alias("n_down"), flat.alias("n_flat")
    ).withColumn(
        "breadth", (F.col("n_up") - F.col("n_down")) / (F.col("n_up") + F.col("n_down") + F.col("n_flat"))
    )


def ma_cross_signals(closes: DataFrame) -> DataFrame:
    """Bars where the 20-bar average crosses the 50-bar average, up or down."""
    avgs = board_averages(closes.select("ticker", "time", "close"))
    p20, p50 = F.lag("ma20").over(_by_ticker()), F.lag("ma50").over(_by_ticker())
    defined = F.col("ma20").isNotNull() & F.col("ma50").isNotNull() & p20.isNotNull() & p50.isNotNull()
    cross = (
        F.when(defined & (p20 <= p50) & (F.col("ma20") > F.col("ma50")), "up")
        .when(defined & (p20 >= p50) & (F.col("ma20") < F.col("ma50")), "down")
    )
    return avgs.withColumn("cross", cross).where(F.col("cross").isNotNull()).select(
        "ticker", "time", "cross", "ma20", "ma50"
    )


def beta_to_market(returns: DataFrame, min_dates: int = 20) -> DataFrame:
    """Beta and alpha of each ticker's return against the equal-weighted market return.

    The market return is a window average per date (one shuffle by date,
    each date holding one row per ticker), then one grouped aggregate per
    ticker; no join and nothing collected.
    """
    r = returns.where(F.col("ret").isNotNull())
    with_m = r.withColumn("m", F.avg("ret").over(Window.partitionBy("time")))
    stats = with_m.groupBy("ticker").agg(
        F.count("ret").alias("n"),
        F.regr_slope("ret", "m").alias("beta"),
        F.regr_intercept("ret", "m").alias("alpha"),
        pearson("ret", "m").alias("_r"),
        F.var_pop("m").alias("_vm"),
    )
    no_var = F.col("_vm") == 0
    return stats.where(F.col("n") >= min_dates).select(
        "ticker",
        "n",
        F.when(~no_var, F.col("beta")).alias("beta"),
        F.when(~no_var, F.col("alpha")).alias("alpha"),
        F.when(~no_var, F.col("_r") * F.col("_r")).alias("r2"),
    )


def rolling_trend_slope(bars: DataFrame, n: int = 20) -> DataFrame:
    """Least-squares slope of close over each full n-bar frame; null closes keep their place.

    The slope does not change when x shifts, so the global bar number serves
    as x and the fit is a plain sliding-frame aggregate.
    """
    frame = _by_ticker().rowsBetween(1 - n, 0)
    k = F.row_number().over(_by_ticker()).cast("double")
    return (
        bars.withColumn("_k", k)
        .withColumn("_frame", F.count(F.lit(1)).over(frame))
        .withColumn("slope", F.regr_slope("close", "_k").over(frame))
        .withColumn("n_used", F.count("close").over(frame).cast("int"))
        .where(F.col("_frame") == n)
        .select("ticker", "time", "slope", "n_used")
    )


def volume_vs_5d_avg(bars: DataFrame, n: int = 5) -> DataFrame:
    """Each bar's volume against the mean volume of the n bars before it."""
    avg_prev = F.avg("volume").over(_by_ticker().rowsBetween(-n, -1))
    return bars.select("ticker", "time", "volume").withColumn("avg5", avg_prev).withColumn(
        "ratio", F.try_divide(F.col("volume"), F.col("avg5"))
    )


def missing_bar_days(bars: DataFrame) -> DataFrame:
    """Per ticker, trading dates between its first and last bar that lack its bar.

    Trading dates are numbered once (their count is bounded by the calendar),
    so each ticker's gap count is a difference of two date numbers minus its
    bar count: no per-ticker date expansion.
    """
    dates = bars.select("time").distinct()
    numbered = dates.withColumn("_i", F.row_number().over(Window.orderBy("time")))
    per = bars.groupBy("ticker").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count_distinct("time").alias("n_bars")
    )
    first = numbered.select(F.col("time").alias("first_time"), F.col("_i").alias("_first_i"))
    last = numbered.select(F.col("time").alias("last_time"), F.col("_i").alias("_last_i"))
    return (
        per.join(first, "first_time")
        .join(last, "last_time")
        .select(
            "ticker", "first_time", "last_time", "n_bars",
            (F.col("_last_i") - F.col("_first_i") + 1 - F.col("n_bars")).cast("bigint").alias("n_missing"),
        )
    )


def stale_tickers(listings: DataFrame, bars: DataFrame, days: int = 10) -> DataFrame:
    """Listed tickers without a bar in the last `days` days before the latest bar date."""
    anchor = anchor_column(bars)
    last = bars.groupBy("ticker").agg(F.max("time").alias("last_time"))
    listed = listings.where(F.col("delisted_on").isNull()).select("ticker")
    joined = listed.join(last, "ticker", "left")
    stale = F.col("last_time").isNull() | (F.col("last_time") <= F.date_sub(anchor, days))
    return joined.where(stale).select(
        "ticker", "last_time", F.datediff(anchor, F.col("last_time")).cast("int").alias("days_behind")
    )


def restated_bars(daily_bars: DataFrame) -> DataFrame:
    """Bars whose values changed between the two latest fetches that hold them."""
    value_cols = ["open", "high", "low", "close", "volume"]
    fetches = daily_bars.distinct()
    w = Window.partitionBy("ticker", "time").orderBy(F.col("fetched_on").desc())
    prev = {c: F.lead(c).over(w) for c in value_cols + ["fetched_on"]}
    ranked = fetches.select(
        "ticker", "time", "fetched_on", *value_cols,
        *[prev[c].alias(f"_p_{c}") for c in prev], F.row_number().over(w).alias("_rn"),
    )
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in value_cols]
    return (
        ranked.where((F.col("_rn") == 1) & F.col("_p_fetched_on").isNotNull())
        .withColumn("changed", F.concat_ws(",", *diffs))
        .where(F.col("changed") != "")
        .select("ticker", "time", F.col("_p_fetched_on").alias("prev_fetched_on"), "fetched_on", "changed")
    )


def bar_quality_reason(prefix: str = "") -> Column:
    """The first failed check of a fetched bar, or null for a clean bar."""
    o, h, lo, c, v = (F.col(prefix + x) for x in ("open", "high", "low", "close", "volume"))
    prices = [o, h, lo, c]
    return (
        F.when(reduce(or_, [p.isNull() for p in prices]), "null_price")
        .when(reduce(or_, [p <= 0 for p in prices]), "non_positive_price")
        .when(h < lo, "range")
        .when((o < lo) | (o > h), "open_out_of_range")
        .when((c < lo) | (c > h), "close_out_of_range")
        .when(v.isNull() | (v < 0), "bad_volume")
    )


def split_bar_quality(daily_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean bars, quarantined bars with a reason); together they are the input rows."""
    checked = daily_bars.withColumn("reason", bar_quality_reason())
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull())
    return clean, quarantine


def snapshot_calendar(daily_bars: DataFrame) -> DataFrame:
    """Date offsets and file labels a run date uses in the extract, screen and retention steps."""
    r = F.col("run_date")
    return daily_bars.select(F.col("fetched_on").alias("run_date")).distinct().select(
        "run_date",
        F.date_sub(r, 365).alias("year_start"),
        F.date_sub(r, 90).alias("screen_start"),
        F.date_sub(r, 1).alias("expire_date"),
        # The history file prefix is a fixed label carried over from the original job.
        F.concat(F.lit("2023_data_"), F.date_format(r, "yyyyMMdd"), F.lit(".csv")).alias("history_file"),
        F.concat(F.lit("stock_"), F.date_format(r, "yyyy-MM-dd"), F.lit(".csv")).alias("daily_file"),
    )


def bar_table(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)
