"""Subscribers and their tickers: counts, live subscriptions and alert delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.text import normalize_ticker
from tickerflow.functions.timecols import utc_month


def normalized(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.withColumn("ticker", normalize_ticker("ticker"))


def active_subscribers(subscribers: DataFrame) -> DataFrame:
    return subscribers.where(F.col("status") == "active").select("subscriber_id", "chat_id")


def current_follows(subscriptions: DataFrame, subscribers: DataFrame | None = None) -> DataFrame:
    """Uncancelled subscriptions, normalized, once per (subscriber, ticker); active subscribers only if given."""
    subs = normalized(subscriptions.where(F.col("cancelled_at").isNull()))
    if subscribers is not None:
        subs = subs.join(active_subscribers(subscribers), "subscriber_id", "left_semi")
    return subs.select("subscriber_id", "ticker").distinct()


def active_subscriber_counts(subscriptions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Distinct active subscribers and subscription rows per ticker."""
    live = normalized(subscriptions.where(F.col("cancelled_at").isNull())).join(
        active_subscribers(subscribers), "subscriber_id", "left_semi"
    )
    return live.groupBy("ticker").agg(
        F.count_distinct("subscriber_id").alias("n_subscribers"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_subscriber_counts(subscriptions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per ticker and month of subscription.

    A HyperLogLog++ sketch per group keeps memory bounded however popular a
    ticker is; at rsd 0.01 the error is about 1%, and small counts are exact.
    """
    subs = normalized(subscriptions).withColumn("month", utc_month("created_at"))
    return subs.groupBy("ticker", "month").agg(F.approx_count_distinct("subscriber_id", rsd).alias("approx_subscribers"))


def live_at(ts: Column, inclusive_start: bool = True) -> Column:
    """The subscription is live at ts: created by then and not cancelled by then."""
    created = F.col("created_at") <= ts if inclusive_start else F.col("created_at") < ts
    return created & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > ts))


def alert_fanout(alerts: DataFrame, subscriptions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Each alert delivered once to every active subscriber whose subscription is live at the alert.

    Takes one alert per snapshot, so alerts are bounded by the calendar and
    broadcast, and a popular ticker is no hot key. Double submissions
    collapse before the one shuffle, which carries only numbers; ticker and
    text are attached after it.
    """
    subs = normalized(subscriptions).select("subscriber_id", "ticker", "created_at", "cancelled_at")
    reachable = subs.join(active_subscribers(subscribers), "subscriber_id")
    live = reachable.join(F.broadcast(alerts.select("snapshot_ts", "ticker")), "ticker").where(live_at(F.col("snapshot_ts")))
    delivered = live.groupBy("snapshot_ts", "subscriber_id").agg(F.min("chat_id").alias("chat_id"))
    return delivered.join(F.broadcast(alerts.select("snapshot_ts", "ticker", "alert_text")), "snapshot_ts").select(
        "snapshot_ts", "subscriber_id", "ticker", "chat_id", "alert_text"
    )


def alert_volume(snapshots: DataFrame, alerts: DataFrame, fanout: DataFrame) -> DataFrame:
    """Per snapshot: alerts produced and messages sent (one per subscriber reached), zero when none.

    Both counts are per-snapshot aggregates with a partial step, so a
    snapshot that reaches many subscribers sends one row per task to the
    shuffle; the snapshot list joins them.
    """
    n_alerts = alerts.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("n_alerts"))
    n_messages = fanout.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("n_messages"))
    return (
        snapshots.join(n_alerts, "snapshot_ts", "left")
        .join(n_messages, "snapshot_ts", "left")
        .select(
            "snapshot_ts",
            F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
            F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
        )
    )


def screen_digest(picks: DataFrame, subscriptions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Each active subscriber's current tickers that passed today's screen."""
    follows = current_follows(subscriptions, subscribers)
    chats = active_subscribers(subscribers)
    return (
        follows.join(picks, "ticker")
        .join(chats, "subscriber_id")
        .select("subscriber_id", "ticker", "chat_id", "correlation_coefficient", "time")
    )


def subscription_match(subscriptions: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Every current follow paired with the latest quote of its ticker.

    The quote side holds one row per ticker; AQE broadcasts it at run time
    when it is small, which also removes any skew from popular tickers.
    """
    follows = current_follows(subscriptions)
    return follows.join(latest_quotes, "ticker").select(
        "subscriber_id", "ticker", "captured_at", "reference_price", "matched_price", "matched_volume"
    )


def followed_quotes(quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The quotes whose ticker has a live subscription at captured_at, each once however many follow it.

    Of the subscriptions that end together the earliest covers the others, so
    all uncancelled ones of a popular ticker are one row before the join.
    """
    spans = normalized(subscriptions).groupBy("ticker", "cancelled_at").agg(F.min("created_at").alias("created_at"))
    spans = spans.withColumnRenamed("ticker", "followed")
    return quotes.join(spans, (F.col("ticker") == F.col("followed")) & live_at(F.col("captured_at")), "left_semi")


def subscription_churn_by_month(subscriptions: DataFrame) -> DataFrame:
    """Per ticker and UTC month: subscriptions created, cancelled, and live at the month's end.

    A subscription is live at the end of a month if it was created before
    the month ended and not cancelled before it ended. Each subscription
    emits at most three events (created, cancelled, and the month it stops
    being live, the later of the two), the events are counted per
    (ticker, month) with a partial aggregate, and the live count is a
    running sum over each ticker's months, which the calendar bounds.
    """
    subs = normalized(subscriptions).select("ticker", "created_at", "cancelled_at")
    cancelled = F.col("cancelled_at").isNotNull()
    ended = F.greatest("created_at", "cancelled_at")
    events = subs.select(
        "ticker",
        F.explode(
            F.array(
                F.struct(utc_month("created_at").alias("month"), F.lit(1).alias("created"), F.lit(0).alias("cancel"),
                         F.lit(1).alias("live")),
                F.when(cancelled, F.struct(utc_month("cancelled_at").alias("month"), F.lit(0).alias("created"),
                                           F.lit(1).alias("cancel"), F.lit(0).alias("live"))),
                F.when(cancelled, F.struct(utc_month(ended).alias("month"), F.lit(0).alias("created"),
                                           F.lit(0).alias("cancel"), F.lit(-1).alias("live"))),
            )
        ).alias("e"),
    ).where(F.col("e").isNotNull()).select("ticker", "e.*")
    per = events.groupBy("ticker", "month").agg(
        F.sum("created").cast("bigint").alias("n_created"),
        F.sum("cancel").cast("bigint").alias("n_cancelled"),
        F.sum("live").cast("bigint").alias("_live"),
    )
    running = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("n_live_at_month_end", F.sum("_live").over(running).cast("bigint")).select(
        "ticker", "month", "n_created", "n_cancelled", "n_live_at_month_end"
    )


def _without_each(text: Column) -> Column:
    """The text without its first character, without its second one, and so on."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _marked(mark: str, texts: Column) -> Column:
    return F.transform(texts, lambda t, i: F.concat(F.lit(mark), i.cast("string") if mark == "replaced" else F.lit(""), F.lit(":"), t))


def mistyped_tickers(subscriptions: DataFrame, subscribers: DataFrame, listings: DataFrame) -> DataFrame:
    """Followed tickers that were never listed, with the live ticker that each subscriber probably meant.

    That is the most followed one that a single character tells apart. Two texts differ so if they are equal
    without the character at one place, or if one without some character is the other. Those remainders are
    joined, so each typed text only meets the tickers close to it, and each is looked up once however many typed it.
    """
    typed = current_follows(subscriptions, subscribers).withColumnRenamed("ticker", "typed")
    typed = typed.join(listings.select(F.col("ticker").alias("typed")), "typed", "left_anti")
    live = listings.where(F.col("delisted_on").isNull()).select("ticker").distinct()
    whole = lambda c: F.array(F.col(c))
    of_ticker = F.concat(_marked("replaced", _without_each(F.col("ticker"))), _marked("left out", _without_each(F.col("ticker"))), _marked("added", whole("ticker")))
    of_typed = F.concat(_marked("replaced", _without_each(F.col("typed"))), _marked("left out", whole("typed")), _marked("added", _without_each(F.col("typed"))))
    near = typed.select("typed").distinct().select("typed", F.explode(of_typed).alias("rest"))
    near = near.join(live.select("ticker", F.explode(of_ticker).alias("rest")), "rest").select("typed", "ticker").distinct()
    followers = active_subscriber_counts(subscriptions, subscribers).select("ticker", "n_subscribers")
    ranked = near.join(followers, "ticker", "left").select("typed", F.struct((-F.coalesce("n_subscribers", F.lit(0))).alias("n"), "ticker").alias("found"))
    meant = ranked.groupBy("typed").agg(F.min("found").alias("found")).select("typed", F.col("found.ticker").alias("suggestion"))
    return typed.join(active_subscribers(subscribers), "subscriber_id").join(meant, "typed", "left").select("subscriber_id", "typed", "chat_id", "suggestion")
