"""Trade, depth-quote and quote-message jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import depth, messages, ticks
from tickerflow.operators.bars import dedup_ticks
from tickerflow.sources.tables import read_table


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")


def _depth(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depth_quotes")


def tick_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ticks(_ticks(spark, root))


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    return ticks.daily_vwap(_ticks(spark, root))


def net_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ticks.net_volume_by_day(_ticks(spark, root))


def session_volume_split(spark: SparkSession, root: str) -> DataFrame:
    return ticks.session_volume_split(_ticks(spark, root))


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    return ticks.late_tick_report(_ticks(spark, root))


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ticks.approx_trade_size_quantiles(_ticks(spark, root))


def top_turnover_tickers(spark: SparkSession, root: str) -> DataFrame:
    return ticks.top_turnover_tickers(_ticks(spark, root), 10)


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    return ticks.latest_quotes(_ticks(spark, root))


def depth_spread_stats(spark: SparkSession, root: str) -> DataFrame:
    return depth.depth_spread_stats(_depth(spark, root))


def ceiling_floor_hits(spark: SparkSession, root: str) -> DataFrame:
    return depth.ceiling_floor_hits(_depth(spark, root))


def quote_scan(spark: SparkSession, root: str, watchlist: str = "KVB,TLN") -> DataFrame:
    return depth.quote_scan(_depth(spark, root), watchlist)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    decoded = messages.decode_messages(read_table(spark, root, "quote_messages"))
    return decoded.select("message_id", "publish_time", *messages.DECODED_COLUMNS, "reject_reason")


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    decoded = messages.decode_messages(read_table(spark, root, "quote_messages"))
    return messages.late_messages(decoded, 600)


def effective_spread(spark: SparkSession, root: str) -> DataFrame:
    """What trading really costs: trades against the mid price just before them, per ticker and day."""
    return depth.effective_spread(read_table(spark, root, "trade_ticks"), read_table(spark, root, "depth_quotes"))


def trading_bursts(spark: SparkSession, root: str) -> DataFrame:
    return ticks.trading_bursts(_ticks(spark, root))


def turnover_totals(spark: SparkSession, root: str) -> DataFrame:
    return ticks.turnover_totals(_ticks(spark, root), read_table(spark, root, "listings"))
