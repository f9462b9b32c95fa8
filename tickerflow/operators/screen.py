"""The daily stock screens: trailing range, 20-bar average, correlation and trend.

Each screen is one lazy plan: dedup aggregate, a date filter against the
latest bar date (a scalar subquery), one window per ticker and one grouped
aggregate. No per-ticker loop and no collect: the number of tickers changes
the size of the shuffle, not the number of jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.bars import latest_fetch_bars
from tickerflow.sources.tables import BAR_COLUMNS


def latest_date(bars: DataFrame) -> DataFrame:
    """The anchor of a screen: the latest bar date over all tickers, as one row."""
    return bars.agg(F.max("time").alias("time"))


def anchor_column(bars: DataFrame, as_of: dt.date | None = None) -> Column:
    """The anchor as a column: a literal date, or a scalar subquery over the bars."""
    if as_of is not None:
        return F.lit(as_of)
    return latest_date(bars).scalar()


def range_start(bars: DataFrame, days: int, as_of: dt.date | None = None) -> Column:
    """anchor - days as a column: a literal, or a scalar subquery of its own.

    As its own subquery (not an expression over the anchor's), a filter
    ``time >= start`` reaches the Parquet scan, so row groups older than
    the range are skipped.
    """
    if as_of is not None:
        return F.date_sub(F.lit(as_of), days)
    return bars.agg(F.date_sub(F.max("time"), days)).scalar()


def trailing_range(
    bars: DataFrame, days: int = 90, as_of: dt.date | None = None, start: Column | None = None
) -> DataFrame:
    """Bars with anchor - days <= time <= anchor, both ends included.

    With no as_of the anchor is the latest bar date, so no bar lies after
    it and only the lower bound filters; that bound is a bare scalar
    subquery (``range_start``) and reaches the Parquet scan. Pass `start`
    to share one subquery with the rest of a plan.
    """
    start = range_start(bars, days, as_of) if start is None else start
    if as_of is None:
        return bars.where(F.col("time") >= start)
    return bars.where(F.col("time").between(start, F.lit(as_of)))


def range_bounds(bars: DataFrame, days: int, as_of: dt.date | None = None) -> tuple[Column, Column]:
    """(anchor - days, anchor) from one scalar subquery.

    The anchor is derived from the start rather than queried again: two
    subqueries over the same table would be merged into one struct-valued
    subquery, and a filter on a struct field no longer reaches the scan.
    """
    start = range_start(bars, days, as_of)
    anchor = F.lit(as_of) if as_of is not None else F.date_add(start, days)
    return start, anchor


def distinct_tickers(bars: DataFrame, days: int = 90) -> DataFrame:
    """Tickers with at least one bar in the trailing range."""
    return trailing_range(bars, days).select("ticker").distinct()


def moving_average(bars: DataFrame, n: int = 20, out: str = "ma", min_periods: int = 1) -> DataFrame:
    """Mean of the non-null closes of this bar and up to n-1 earlier bars of the ticker.

    Rows, not days. With min_periods = n the average is null until the frame
    holds n bars (the indicator-board convention). The average of equal closes is
    exactly that close, so flat prices have no trend.
    """
    w = Window.partitionBy("ticker").orderBy("time")
    frame = w.rowsBetween(1 - n, 0)
    least = F.min("close").over(frame)
    ma = F.when(least == F.max("close").over(frame), least).otherwise(F.avg("close").over(frame))
    if min_periods > 1:
        ma = F.when(F.row_number().over(w) >= min_periods, ma)
    return bars.withColumn(out, ma)


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over pairs with both sides non-null.

    Null (never an error) for fewer than two pairs or a zero-variance side,
    where the built-in corr would divide by zero.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def screen_input(
    daily_bars: DataFrame, days: int = 90, n: int = 20, as_of: dt.date | None = None, start: Column | None = None
) -> DataFrame:
    """Deduplicated bars of the trailing range with their n-bar average; bars without one dropped.

    The date filter runs before the window, so the average restarts inside
    the range. It is on the grouping column, so it is pushed below the
    dedup aggregate into the scan.
    """
    start = range_start(daily_bars, days, as_of) if start is None else start
    bars = trailing_range(latest_fetch_bars(daily_bars), days, as_of, start)
    return moving_average(bars, n, out="ma20").where(F.col("ma20").isNotNull())


def average_close_correlation(screened: DataFrame) -> DataFrame:
    """Per ticker: pairs counted and the correlation of the average with the close."""
    return screened.groupBy("ticker").agg(
        F.regr_count("ma20", "close").alias("n_pairs"),
        pearson("ma20", "close").alias("correlation"),
    )


def correlation_band(stats: DataFrame, lo: float = 0.5, hi: float = 0.7, col: str = "correlation") -> DataFrame:
    """Closed band lo <= r <= hi; null and NaN fail."""
    r = F.col(col)
    return stats.where(r.between(lo, hi) & ~F.isnan(r))


def screen_result(stats: DataFrame, anchor: Column, col: str = "correlation") -> DataFrame:
    """The published screen row: ticker, 32-bit correlation and the anchor date."""
    return stats.select(
        "ticker",
        F.col(col).cast("float").alias("correlation_coefficient"),
        anchor.alias("time"),
    )


def stable_stock_screen(
    daily_bars: DataFrame,
    days: int = 90,
    n: int = 20,
    lo: float = 0.5,
    hi: float = 0.7,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Tickers whose n-bar average of close correlates with close within [lo, hi] over the range."""
    start, anchor = range_bounds(daily_bars, days, as_of)
    stats = average_close_correlation(screen_input(daily_bars, days, n, as_of, start))
    return screen_result(correlation_band(stats, lo, hi), anchor)


def average_trend(screened: DataFrame) -> DataFrame:
    """Least-squares line of the average against the zero-based bar index, per ticker."""
    w = Window.partitionBy("ticker").orderBy("time")
    indexed = screened.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    return indexed.groupBy("ticker").agg(
        F.count("ma20").alias("n"),
        F.regr_slope("ma20", "x").alias("slope"),
        F.regr_intercept("ma20", "x").alias("intercept"),
        F.regr_r2("ma20", "x").alias("r2"),
    )


def uptrend_screen(
    daily_bars: DataFrame,
    days: int = 90,
    n: int = 20,
    min_r2: float = 0.0,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Tickers whose n-bar average rises: positive slope and r2 >= min_r2."""
    start, anchor = range_bounds(daily_bars, days, as_of)
    trend = average_trend(screen_input(daily_bars, days, n, as_of, start))
    return trend.where((F.col("slope") > 0) & (F.col("r2") >= min_r2)).select(
        "ticker", "slope", "intercept", "r2", anchor.alias("time")
    )


def trend_model(screened: DataFrame) -> DataFrame:
    """The trend line as a forecasting model: next-bar forecast and direction per ticker."""
    return (
        average_trend(screened)
        .where(F.col("n") >= 2)
        .withColumn("forecast", F.col("intercept") + F.col("slope") * F.col("n"))
        .withColumn("rising", F.col("slope") > 0)
        .select("ticker", "n", "slope", "intercept", "r2", "forecast", "rising")
    )


def screen_preview(result: DataFrame, k: int = 5) -> DataFrame:
    """The first k screen rows by ticker (a top-k, planned as TakeOrderedAndProject)."""
    return result.orderBy("ticker").limit(k)


def bar_columns(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)
