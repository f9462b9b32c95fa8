"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema skips Parquet footer merging and keeps the
types stable when a file is rewritten by another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D, _S, _TS, _L, _I, _DT = (
    T.DoubleType(),
    T.StringType(),
    T.TimestampType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BAR_COLUMNS = ["time", "open", "high", "low", "close", "volume", "ticker"]

# Daily bars as the feed and the CSV snapshots carry them.
BARS = _schema(
    ("time", _DT), ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D), ("ticker", _S)
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(
        ("ticker", _S), ("listing_pos", _L), ("exchange", _S), ("kind", _S), ("underlying", _S),
        ("organ_name", _S), ("industry", _S), ("listed_on", _DT), ("delisted_on", _DT),
    ),
    "daily_bars": _schema(*[(f.name, f.dataType) for f in BARS.fields], ("fetched_on", _DT)),
    "trade_ticks": _schema(
        ("trade_id", _L), ("ticker", _S), ("ts", _TS), ("price", _D), ("size", _D), ("side", _S),
        ("session", _S), ("recv_ts", _TS),
    ),
    "depth_quotes": _schema(
        ("ticker", _S), ("captured_at", _TS), ("reference_price", _D), ("ceiling_price", _D),
        ("floor_price", _D),
        *[(f"{side}_{n}_{part}", _D) for side in ("bid",) for n in (1, 2, 3) for part in ("price", "volume")],
        *[(f"{side}_{n}_{part}", _D) for side in ("ask",) for n in (1, 2, 3) for part in ("price", "volume")],
        ("matched_price", _D), ("matched_volume", _D), ("total_volume", _D), ("foreign_net_volume", _D),
    ),
    "depth_feed_log": _schema(("ticker", _S), ("captured_at", _TS)),
    "quote_landings": _schema(("message_id", _L), ("landed_at", _TS)),
    "alert_outbox": _schema(
        ("alert_id", _L), ("snapshot_ts", _TS), ("subscriber_id", _L), ("chat_id", _L), ("ticker", _S),
        ("alert_text", _S), ("queued_at", _TS),
    ),
    "alert_sends": _schema(("alert_id", _L), ("attempted_at", _TS), ("status", _S)),
    "quote_messages": _schema(("message_id", _L), ("publish_time", _TS), ("data", _S)),
    "board_rows": _schema(
        ("snapshot_ts", _TS), ("board_pos", _I), ("ticker", _S), ("price", _D), ("volume_vs_5d_avg", _D),
        ("trading_pace", _D), ("net_volume", _D), ("net_volume_pct", _D), ("rsi", _D), ("macd_hist", _D),
        ("macd_signal", _S), ("technical_signal", _S), ("moving_average_signal", _S), ("ma20", _D),
        ("ma50", _D), ("ma100", _D), ("session", _S), ("foreign_net_volume", _D), ("fetched_at", _TS),
    ),
    "subscribers": _schema(
        ("subscriber_id", _L), ("chat_id", _L), ("display_name", _S), ("language", _S), ("status", _S),
        ("joined_at", _TS),
    ),
    "subscriptions": _schema(
        ("subscription_id", _L), ("subscriber_id", _L), ("ticker", _S), ("created_at", _TS),
        ("cancelled_at", _TS),
    ),
    "watchlists": _schema(
        ("watchlist_id", _L), ("subscriber_id", _L), ("name", _S), ("tickers", _S), ("updated_at", _TS),
    ),
}

# The fifteen indicator-board columns, in feed position order.
BOARD_COLUMNS = [
    "ticker", "price", "volume_vs_5d_avg", "trading_pace", "net_volume", "net_volume_pct", "rsi",
    "macd_hist", "macd_signal", "technical_signal", "moving_average_signal", "ma20", "ma50", "ma100",
    "session",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


# Default bound on the input of one micro-batch. A backlog then runs as a
# sequence of bounded batches: the watermark advances between them, so
# dedup and window state is evicted as the stream goes instead of holding
# the whole backlog at once. Raise it for a large cluster.
BATCH_BYTES = 8 << 30


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Read a stored table as a file stream, in file order, under its declared schema.

    The table may be one file or a folder of files; a glob with the folder
    as base path covers both, and new files are picked up as they land.
    Each micro-batch takes at most `files_per_batch` files when given, and
    otherwise files up to about `bytes_per_batch` bytes (always at least one).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("basePath", root.rstrip("/"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(table_path(root, name) + "*")
