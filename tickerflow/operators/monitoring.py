"""Health of the quote flow and the alert outbox: landing latency, gaps in the feed, alerts left to send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.timecols import exchange_day, exchange_day_start
from tickerflow.operators.messages import good_quotes

#: Trading hours as minutes after local midnight: morning and afternoon session.
OPEN, LUNCH, REOPEN, CLOSE = 540, 690, 780, 900


def flow_latency(decoded: DataFrame, landings: DataFrame) -> DataFrame:
    """Per good message, milliseconds from its capture to its first landing; null if either is unknown."""
    good = good_quotes(decoded).select("message_id", "ticker", "captured_at", "publish_time").distinct()
    first = landings.groupBy("message_id").agg(F.min("landed_at").alias("landed_at"))
    latency = F.floor((F.unix_micros("landed_at") - F.unix_micros("captured_at")) / 1000).cast("bigint")
    return good.join(first, "message_id", "left").withColumn("latency_ms", latency)


def unsent_alerts(outbox: DataFrame, sends: DataFrame) -> DataFrame:
    """Queued alerts without a sent mark, numbered per chat from the oldest on."""
    queued = outbox.select("chat_id", "alert_id", "alert_text", "queued_at").distinct()
    left = queued.join(sends.where("status = 'sent'").select("alert_id").distinct(), "alert_id", "left_anti")
    place = F.row_number().over(Window.partitionBy("chat_id").orderBy("queued_at", "alert_id"))
    return left.select("chat_id", place.alias("send_order"), "alert_id", "alert_text", "queued_at")


def _trading_minutes(minute: Column) -> Column:
    """Minutes of trading since the open; the lunch break adds none."""
    return F.least(minute, F.lit(LUNCH)) - OPEN + F.greatest(minute - REOPEN, F.lit(0))


def feed_gaps(feed_log: DataFrame, listings: DataFrame, daily_bars: DataFrame, max_gap: float = 15) -> DataFrame:
    """Per listed ticker and exchange day, the stretches of more than max_gap trading minutes without a snapshot.

    The exchange days are one short array, bounded by the calendar, that every
    listing is expanded with.
    """
    seen = feed_log.select("ticker", "captured_at").distinct().withColumn("day", exchange_day("captured_at"))
    span = seen.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    days = daily_bars.where(F.col("time").between(span["first"], span["last"])).agg(F.collect_set("time")).scalar()
    listed_then = (F.col("listed_on") <= F.col("day")) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > F.col("day")))
    dated = listings.withColumn("days", days).withColumn("day", F.explode("days"))
    covered = dated.where(listed_then).select("ticker", "day").distinct()

    minute = (F.unix_micros("at") - F.unix_micros(exchange_day_start("day"))) / 60e6
    edges = covered.select("ticker", "day", F.explode(F.array(*(exchange_day_start("day") + F.make_dt_interval(mins=F.lit(m)) for m in (OPEN, CLOSE)))).alias("at"))
    inside = F.col("minute").between(OPEN, LUNCH) | F.col("minute").between(REOPEN, CLOSE)
    snapshots = seen.select("ticker", "day", F.col("captured_at").alias("at")).join(covered, ["ticker", "day"], "left_semi")
    points = edges.unionByName(snapshots).withColumn("minute", minute).where(inside)
    before = Window.partitionBy("ticker", "day").orderBy("at")
    gap = _trading_minutes(F.col("minute")) - F.lag(_trading_minutes(F.col("minute"))).over(before)
    stretches = points.select("ticker", "day", F.lag("at").over(before).alias("gap_start"), F.col("at").alias("gap_end"), gap.alias("gap_minutes"))
    return stretches.where(F.col("gap_minutes") > max_gap)
