"""Board, watchlist, subscriber and alert jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.text import DEFAULT_WATCHLIST
from tickerflow.operators import board as board_ops
from tickerflow.operators import depth, recommendations, storage, subscribers
from tickerflow.operators.screen import stable_stock_screen
from tickerflow.session import checkpoint_root, work_dir
from tickerflow.sources.tables import read_table


def _board(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_rows")


def board_scan(spark: SparkSession, root: str, watchlist: str = DEFAULT_WATCHLIST) -> DataFrame:
    return board_ops.board_scan(_board(spark, root), watchlist)


def has_buy_signal(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.has_buy_signal(_board(spark, root))


def first_buy(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.first_buy(_board(spark, root))


def hourly_buy_alerts(spark: SparkSession, root: str, watchlist: str = DEFAULT_WATCHLIST) -> DataFrame:
    return board_ops.hourly_buy_alerts(_board(spark, root), watchlist)


def buy_signal_streaks(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.buy_signal_streaks(_board(spark, root))


def watchlist_expand(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.watchlist_expand(read_table(spark, root, "watchlists"), read_table(spark, root, "listings"))


def watchlist_buy_alerts(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.watchlist_buy_alerts(read_table(spark, root, "watchlists"), _board(spark, root))


def active_subscriber_counts(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.active_subscriber_counts(
        read_table(spark, root, "subscriptions"), read_table(spark, root, "subscribers")
    )


def approx_subscriber_counts(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.approx_subscriber_counts(read_table(spark, root, "subscriptions"))


FANOUT_KEYS = ["snapshot_ts", "subscriber_id"]
FANOUT_OUTBOX_SCHEMA = (
    "snapshot_ts TIMESTAMP, subscriber_id BIGINT, ticker STRING, chat_id BIGINT, alert_text STRING, day DATE"
)


def deliver_alert_fanout(spark: SparkSession, root: str, outbox: str) -> int:
    """Fan the hourly alerts out to subscribers' chats and append them to the outbox at `outbox`.

    A (snapshot_ts, subscriber_id) already in the outbox is not appended
    again, so rerunning the job sends nothing twice. Returns the rows added.
    """
    checkpoint_root(spark)
    alerts = board_ops.hourly_buy_alerts(_board(spark, root), DEFAULT_WATCHLIST).checkpoint()
    rows = subscribers.alert_fanout(
        alerts, read_table(spark, root, "subscriptions"), read_table(spark, root, "subscribers")
    )
    return storage.append_once(spark, rows, outbox, FANOUT_KEYS, "snapshot_ts", moments=alerts)


def subscription_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.subscription_churn_by_month(read_table(spark, root, "subscriptions"))


def alert_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per board snapshot: hourly alerts produced and chat messages the fan-out sends for them."""
    checkpoint_root(spark)
    board = _board(spark, root)
    alerts = board_ops.hourly_buy_alerts(board, DEFAULT_WATCHLIST).checkpoint()
    fanout = subscribers.alert_fanout(
        alerts, read_table(spark, root, "subscriptions"), read_table(spark, root, "subscribers")
    )
    return subscribers.alert_volume(board.select("snapshot_ts").distinct(), alerts, fanout)


def subscriber_alert_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Deliver every alert into a fresh outbox and return the outbox's rows."""
    outbox = work_dir(spark, "fanout_outbox")
    deliver_alert_fanout(spark, root, outbox)
    return spark.read.schema(FANOUT_OUTBOX_SCHEMA).parquet(outbox).select(*FANOUT_KEYS, "ticker", "chat_id", "alert_text")


def subscriber_screen_digest(spark: SparkSession, root: str) -> DataFrame:
    picks = stable_stock_screen(read_table(spark, root, "daily_bars"))
    return subscribers.screen_digest(
        picks, read_table(spark, root, "subscriptions"), read_table(spark, root, "subscribers")
    )


def subscription_match(spark: SparkSession, root: str) -> DataFrame:
    quotes = depth.latest_snapshot(read_table(spark, root, "depth_quotes"))
    return subscribers.subscription_match(read_table(spark, root, "subscriptions"), quotes)


def ticker_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five live tickers for every active subscriber that followers of their tickers follow besides."""
    follows = subscribers.current_follows(read_table(spark, root, "subscriptions"), read_table(spark, root, "subscribers"))
    live = read_table(spark, root, "listings").where(F.col("delisted_on").isNull()).select("ticker")
    return recommendations.ticker_recommendations(follows.join(live, "ticker", "left_semi"))


def mistyped_ticker_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.mistyped_tickers(*(read_table(spark, root, name) for name in ("subscriptions", "subscribers", "listings")))
