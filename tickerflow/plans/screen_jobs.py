"""Screen and bar jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables, reads what it
needs under declared schemas and returns one lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.timecols import exchange_day, exchange_day_start
from tickerflow.operators import bars as bar_ops
from tickerflow.operators import backfill, screen
from tickerflow.sources.tables import read_table


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def stable_stock_screen(spark: SparkSession, root: str) -> DataFrame:
    """Flagship daily screen over the stored bars."""
    return screen.stable_stock_screen(_bars(spark, root))


def uptrend_screen(spark: SparkSession, root: str) -> DataFrame:
    return screen.uptrend_screen(_bars(spark, root))


def latest_bar_date(spark: SparkSession, root: str) -> DataFrame:
    return screen.latest_date(_bars(spark, root))


def trailing_range(spark: SparkSession, root: str) -> DataFrame:
    bars = bar_ops.latest_fetch_bars(_bars(spark, root))
    return screen.bar_columns(screen.trailing_range(bars, 90))


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    return screen.distinct_tickers(_bars(spark, root), 90)


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    bars = bar_ops.latest_fetch_bars(_bars(spark, root))
    return screen.moving_average(bars, 20).select("ticker", "time", "close", "ma")


def average_close_correlation(spark: SparkSession, root: str) -> DataFrame:
    return screen.average_close_correlation(screen.screen_input(_bars(spark, root)))


def average_trend(spark: SparkSession, root: str) -> DataFrame:
    return screen.average_trend(screen.screen_input(_bars(spark, root)))


def ma20_trend_model(spark: SparkSession, root: str) -> DataFrame:
    return screen.trend_model(screen.screen_input(_bars(spark, root)))


def screen_preview(spark: SparkSession, root: str) -> DataFrame:
    return screen.screen_preview(stable_stock_screen(spark, root), 5)


def bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.bars_from_ticks(read_table(spark, root, "trade_ticks"))


def hourly_bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.hourly_bars_from_ticks(read_table(spark, root, "trade_ticks"))


def _tick_screen_input(spark: SparkSession, root: str, days: int = 90, n: int = 20):
    """Bars built from trades in the trailing range, with their n-bar average.

    The range starts at the first instant of the exchange day `days` before
    the latest trade day. That instant is one scalar subquery over the raw
    ts column, and the bare ``ts >= start`` filter reaches the Parquet scan,
    so row groups of older trades are skipped rather than read and then
    dropped. The anchor (latest bar date) follows from the same instant.
    The day filter that bounds the range exactly runs before any shuffle.
    """
    ticks = read_table(spark, root, "trade_ticks")
    first_day = F.date_sub(F.max(exchange_day("ts")), days)
    start = ticks.agg(exchange_day_start(first_day)).scalar()
    anchor = F.date_add(exchange_day(start), days)
    in_range = (F.col("ts") >= start) & exchange_day("ts").between(F.date_sub(anchor, days), anchor)
    bars = bar_ops.closes_from_ticks(ticks.where(in_range), exchange_day("ts"), "time")
    averaged = screen.moving_average(bars, n, out="ma20").where("ma20 IS NOT NULL")
    return averaged, anchor


def tick_stable_stock_screen(spark: SparkSession, root: str) -> DataFrame:
    """The correlation screen on bars built from trades; those bars are already unique."""
    averaged, anchor = _tick_screen_input(spark, root)
    stats = screen.average_close_correlation(averaged)
    return screen.screen_result(screen.correlation_band(stats), anchor)


def tick_uptrend_screen(spark: SparkSession, root: str) -> DataFrame:
    averaged, anchor = _tick_screen_input(spark, root)
    trend = screen.average_trend(averaged)
    return trend.where("slope > 0 AND r2 >= 0").select("ticker", "slope", "intercept", "r2", anchor.alias("time"))


def screen_settings_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Returns over the next 20 bars by length of the moving average and by correlation, to choose the screen's settings."""
    return backfill.screen_settings_sweep(_bars(spark, root))
