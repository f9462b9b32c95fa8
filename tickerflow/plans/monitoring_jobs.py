"""Jobs that watch the quote flow and drain the alert outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators import monitoring
from tickerflow.operators.messages import decode_messages
from tickerflow.session import work_dir
from tickerflow.sources.tables import read_table
from tickerflow.streaming.sinks import read_written

HANDED_OVER = "chat_id BIGINT, send_order INT, alert_id BIGINT, alert_text STRING, queued_at TIMESTAMP, status STRING, run STRING"


def quote_flow_latency(spark: SparkSession, root: str) -> DataFrame:
    decoded = decode_messages(read_table(spark, root, "quote_messages"))
    return monitoring.flow_latency(decoded, read_table(spark, root, "quote_landings"))


def quote_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.feed_gaps(*(read_table(spark, root, name) for name in ("depth_feed_log", "listings", "daily_bars")))


def drain_alert_outbox(spark: SparkSession, root: str, handed_over: str, run: str) -> DataFrame:
    """Hand over the alerts left to send and mark them sent, in one write to the table at `handed_over`.

    Later runs see those marks beside the logged attempts, so nothing is handed over twice.
    """
    marks = read_written(spark, handed_over, StructType.fromDDL(HANDED_OVER))
    sends = read_table(spark, root, "alert_sends").select("alert_id", "status").unionByName(marks.select("alert_id", "status"))
    left = monitoring.unsent_alerts(read_table(spark, root, "alert_outbox"), sends)
    left.withColumns({"status": F.lit("sent"), "run": F.lit(run)}).write.mode("append").partitionBy("run").parquet(handed_over)
    return spark.read.schema(HANDED_OVER).parquet(handed_over).where(F.col("run") == run).drop("status", "run")


def subscriber_alert_outbox_drain(spark: SparkSession, root: str) -> DataFrame:
    return drain_alert_outbox(spark, root, work_dir(spark, "handed_over"), "first")
