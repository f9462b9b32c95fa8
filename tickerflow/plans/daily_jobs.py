"""Indicator and analytics jobs over the stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.text import DEFAULT_WATCHLIST, alert_text
from tickerflow.functions.timecols import utc_hour
from tickerflow.operators import analytics, backtest, indicators
from tickerflow.operators.board import first_per_group
from tickerflow.operators.bars import closes, closes_from_ticks, latest_fetch_bars
from tickerflow.sources.tables import read_table


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return closes(_daily(spark, root))


def board_averages(spark: SparkSession, root: str) -> DataFrame:
    return indicators.board_averages(_closes(spark, root).select("ticker", "time", "close"))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi(_closes(spark, root), 14)


def macd(spark: SparkSession, root: str) -> DataFrame:
    return indicators.macd(_closes(spark, root), 12, 26, 9)


def indicator_board(spark: SparkSession, root: str) -> DataFrame:
    return indicators.indicator_board(_closes(spark, root))


def indicator_board_vs_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stored board indicators beside those rebuilt from bars, to see whether the feed can be trusted."""
    return indicators.board_differences(read_table(spark, root, "board_rows"), _closes(spark, root))


def rsi_extremes(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi_extremes(_closes(spark, root), 14, 70.0, 30.0)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_returns(_closes(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_volatility(analytics.daily_returns(_closes(spark, root)))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.market_breadth(analytics.daily_returns(_closes(spark, root)))


def ma_cross_signals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ma_cross_signals(_closes(spark, root))


def beta_to_market(spark: SparkSession, root: str) -> DataFrame:
    return analytics.beta_to_market(analytics.daily_returns(_closes(spark, root)))


def rolling_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_trend_slope(latest_fetch_bars(_daily(spark, root)))


def volume_vs_5d_avg(spark: SparkSession, root: str) -> DataFrame:
    return analytics.volume_vs_5d_avg(latest_fetch_bars(_daily(spark, root)))


def missing_bar_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.missing_bar_days(_daily(spark, root).select("ticker", "time"))


def stale_tickers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stale_tickers(read_table(spark, root, "listings"), _daily(spark, root), 10)


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    return analytics.restated_bars(_daily(spark, root))


def snapshot_calendar(spark: SparkSession, root: str) -> DataFrame:
    return analytics.snapshot_calendar(_daily(spark, root))


def hourly_board_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    return indicators.hourly_macd_board(closes_from_ticks(read_table(spark, root, "trade_ticks"), utc_hour("ts"), "bar_start"))


def tick_hourly_buy_alerts(spark: SparkSession, root: str, watchlist: str = DEFAULT_WATCHLIST) -> DataFrame:
    """Hourly Buy alerts computed from trades: the first watchlist ticker labelled Buy each hour.

    The watchlist filter reaches the trade scan, so only the watched tickers'
    trades are read and turned into hourly bars.
    """
    items = watchlist.split(",")
    pos = F.array_position(F.array(*[F.lit(t) for t in items]), F.col("ticker")).cast("int")
    ticks = read_table(spark, root, "trade_ticks").where(F.col("ticker").isin(items))
    board = indicators.hourly_macd_board(closes_from_ticks(ticks, utc_hour("ts"), "bar_start"))
    buys = board.where(F.col("macd_signal") == "Buy").withColumn("watch_pos", pos)
    first = first_per_group(buys, ["snapshot_ts"], ["watch_pos"])
    return first.select(
        "snapshot_ts", "ticker", "price", "macd_signal", alert_text("ticker", "price", "macd_signal").alias("alert_text")
    )


def return_correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    from tickerflow.operators.correlation import return_correlation_pairs as top_partners

    return top_partners(analytics.daily_returns(_closes(spark, root)), k=5, min_common=60)


def macd_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.macd_strategy_backtest(_closes(spark, root))
