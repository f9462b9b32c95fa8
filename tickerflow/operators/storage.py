"""Sinks and table maintenance: dated CSV snapshots, the warehouse table, retention and merges.

Dated snapshots live in a managed CSV table partitioned by snapshot_date
inside a database whose location is a shared folder. Writing one date is a
static-partition INSERT OVERWRITE, so other dates are never touched, and
expiring a date is ALTER TABLE ... DROP PARTITION, so the catalog, not this
code, removes the files it manages.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.timecols import utc_day
from tickerflow.session import checkpoint_root
from tickerflow.sources.tables import BAR_COLUMNS, BARS

BAR_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in BARS.fields)


class EmptyExtractError(RuntimeError):
    """The extract returned no rows; nothing was overwritten or deleted."""


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def ensure_snapshot_table(spark: SparkSession, table: str) -> None:
    """A managed CSV table of daily bars with a header, partitioned by snapshot_date. A malformed value fails its readers."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({BAR_DDL}, snapshot_date DATE) "
        "USING csv OPTIONS (header 'true', mode 'FAILFAST') PARTITIONED BY (snapshot_date)"
    )


def write_snapshot(spark: SparkSession, bars: DataFrame, table: str, as_of: dt.date) -> None:
    """Replace the snapshot of one date (and only that date) with the given bars."""
    view = f"_snapshot_{uuid.uuid4().hex}"
    bars.select(*BAR_COLUMNS).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (snapshot_date = DATE'{as_of.isoformat()}') "
            f"SELECT {', '.join(BAR_COLUMNS)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def write_snapshots_by(spark: SparkSession, rows: DataFrame, table: str, date_col: str) -> None:
    """Write rows into the snapshot table, one partition per value of date_col (dynamic)."""
    view = f"_snapshot_{uuid.uuid4().hex}"
    rows.select(*BAR_COLUMNS, F.col(date_col).alias("snapshot_date")).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} PARTITION (snapshot_date) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def read_snapshot(spark: SparkSession, table: str, as_of: dt.date) -> DataFrame:
    """The bars of one snapshot date, under the table's declared schema (partition pruned)."""
    return spark.table(table).where(F.col("snapshot_date") == F.lit(as_of)).select(*BAR_COLUMNS)


def snapshot_dates(spark: SparkSession, table: str) -> list[dt.date]:
    """The snapshot dates present, from catalog metadata (one entry per partition)."""
    parts = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return sorted(dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in parts)


def expire_snapshots(spark: SparkSession, table: str, as_of: dt.date, keep_days: int = 1) -> list[dt.date]:
    """Drop every snapshot with snapshot_date <= as_of - keep_days, if as_of itself is loaded.

    All expired dates go, not only yesterday's, so a missed run leaves
    nothing behind. Without a non-empty snapshot for as_of nothing is dropped.
    """
    loaded = spark.table(table).where(F.col("snapshot_date") == F.lit(as_of)).limit(1).count() > 0
    if not loaded:
        return []
    cutoff = as_of - dt.timedelta(days=keep_days)
    expired = [d for d in snapshot_dates(spark, table) if d <= cutoff]
    for d in expired:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (snapshot_date = DATE'{d.isoformat()}')")
    return expired


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a warehouse table with the given rows (Parquet)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def write_dated_csv(df: DataFrame, root: str, as_of: dt.date) -> None:
    """Write rows as CSV with a header under snapshot_date = as_of, replacing only that date.

    The date's folder is the target itself, so a rerun without rows leaves none behind.
    """
    df.write.mode("overwrite").option("header", True).csv(f"{root}/snapshot_date={as_of.isoformat()}")


def read_dated_csv(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Read back one dated CSV folder under the declared bar schema, failing on malformed rows."""
    schema = f"{BAR_DDL}, snapshot_date DATE"
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(root)
    return df.where(F.col("snapshot_date") == F.lit(as_of)).select(*BAR_COLUMNS)


def screen_append(result: DataFrame, path: str, replace: DataFrame | None = None) -> None:
    """Append a screen result to its history, partitioned by time.

    With `replace`, one column with the dates that were screened, the result
    replaces what the history holds for them, also where it has no rows.
    """
    # Each date goes to one task, so it is written as one file. The count is
    # explicit: a screen result is small, and left to AQE its partitions would
    # coalesce into one task that creates every date's file in turn.
    n = result.sparkSession.sparkContext.defaultParallelism
    writer = result.repartition(n, "time").write.partitionBy("time")
    if replace is None:
        writer.mode("append").parquet(path)
        return
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    # A dynamic overwrite leaves a partition alone that gets no rows: those dates are emptied one by one.
    stored = result.sparkSession.read.schema(result.schema).parquet(path).select("time").distinct()
    screened = replace.toDF("time").distinct()
    stale = stored.join(screened, "time", "left_semi").join(result.select("time").distinct(), "time", "left_anti")
    for row in stale.collect():
        result.limit(0).drop("time").write.mode("overwrite").parquet(f"{path}/time={row.time.isoformat()}")


def merge_bars(spark: SparkSession, table_path: str, source: DataFrame) -> dict[str, int]:
    """Upsert a fetch of bars into the bar table stored at table_path, partitioned by month.

    Only the months the source touches are read and rewritten (dynamic
    partition overwrite). A source row replaces the table row with the same
    (ticker, time), nulls included; new keys are inserted; other rows stay.
    A source row equal to the stored row in every column counts as
    unchanged, so repeating a merge reports no replacements.
    The merged months are checkpointed before the write, so the write never
    reads the files it replaces. Returns counts of inserted, replaced and
    unchanged rows.
    """
    checkpoint_root(spark)
    cols = [*BAR_COLUMNS, "fetched_on"]
    src = source.select(*cols).distinct().withColumn("month", F.trunc("time", "month"))
    # One row per calendar month touched: bounded by the calendar, safe to broadcast.
    months = F.broadcast(src.select("month").distinct())
    current = _bar_table_rows(spark, table_path).join(months, "month", "left_semi")
    t = current.select(*[F.col(c).alias(f"t_{c}") for c in [*cols, "month"]])
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in [*cols, "month"]], F.lit(True).alias("_src"))
    joined = t.join(s, (F.col("t_ticker") == F.col("s_ticker")) & (F.col("t_time") == F.col("s_time")), "full_outer")
    from_src = F.col("_src").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    action = (
        F.when(~from_src, "unchanged")
        .when(F.col("t_ticker").isNull(), "inserted")
        .when(same, "unchanged")
        .otherwise("replaced")
    )
    merged = joined.select(
        *[F.when(from_src, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in [*cols, "month"]],
        action.alias("action"),
    ).checkpoint()
    counts = {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()}
    rows_before = _bar_table_rows(spark, table_path).count()
    (
        merged.drop("action")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table_path)
    )
    replaced = int(counts.get("replaced", 0))
    return {"inserted": int(counts.get("inserted", 0)), "replaced": replaced, "unchanged": rows_before - replaced}


# The bar table: daily bars with their fetch date, partitioned by calendar month.
BAR_TABLE_SCHEMA = f"{BAR_DDL}, fetched_on DATE, month DATE"


def _bar_table_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored bar table under its declared schema (so an empty table reads as empty)."""
    return spark.read.schema(BAR_TABLE_SCHEMA).parquet(table_path)


def write_bar_table(bars: DataFrame, table_path: str) -> None:
    """Create the month-partitioned bar table from a set of bars."""
    bars.select(*BAR_COLUMNS, "fetched_on").withColumn("month", F.trunc("time", "month")).write.mode(
        "overwrite"
    ).partitionBy("month").parquet(table_path)


def read_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    return _bar_table_rows(spark, table_path).select(*BAR_COLUMNS, "fetched_on")


def append_once(
    spark: SparkSession, rows: DataFrame, path: str, keys: list[str], day_of: str, moments: DataFrame | None = None
) -> int:
    """Append to an outbox the rows whose key it does not hold yet; returns how many were appended.

    The outbox is partitioned by the UTC day of the ``day_of`` timestamp, a
    key or determined by the keys, so checking what was sent reads only the
    days the new rows fall on (the distinct days are bounded by the calendar
    and broadcast). ``moments`` is a smaller table with all ``day_of`` values
    of the rows; without it the rows are computed once more to find their
    days. Repeated rows collapse first; rows with one key must be equal. The
    check and the append are one job: the files read are listed when the job
    is planned, and the appended files appear only when it commits. The
    appended count is observed during the write.
    """
    fresh = rows.distinct().withColumn("day", utc_day(day_of))
    try:
        sent = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        sent = None
    if sent is not None:
        days = F.broadcast((rows if moments is None else moments).select(utc_day(day_of).alias("day")).distinct())
        fresh = fresh.join(sent.join(days, "day", "left_semi").select(*keys), keys, "left_anti")
    appended = Observation("appended")
    fresh.observe(appended, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy("day").parquet(path)
    return int(appended.get["n"])
