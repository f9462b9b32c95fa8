"""Erase subscribers who left from every stored table that holds rows of theirs.

The tables are managed by the catalog and partitioned by version; the newest version is the table. What stays of a
table is written as its next version, which the catalog lists only once it is complete. Then older versions are
dropped with their files, so no copy of an erased row is left behind.

Each table is rewritten whole: subscribers who leave have rows in nearly all files of the outbox.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What tells which rows to erase goes last, so a run after a crash still finds the rest: alerts name the
#: subscribers of their sends, and subscribers say who left.
ERASURE_ORDER = ["alert_sends", "alert_outbox", "watchlists", "subscriptions", "subscribers"]
LOG_COLUMNS = ["table_name", "subscriber_id", "n_removed"]


def _versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect())


def newest_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the table's newest version."""
    return spark.table(table).where(F.col("version") == _versions(spark, table)[-1]).drop("version")


def write_version(rows: DataFrame, database: str, name: str, version: int) -> None:
    """Store rows as one version of a table: in a new folder, which one step in the catalog then makes part of the table."""
    spark, table = rows.sparkSession, f"`{database}`.{name}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, version INT) USING parquet PARTITIONED BY (version)")
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (version = {version}) LOCATION '{folder}'")


def _log_removed(removed: DataFrame, log: str, name: str, version: int) -> bool:
    """Log how many rows of each subscriber the next version of a table lacks; returns whether there are any."""
    spark = removed.sparkSession
    if not spark.catalog.tableExists(log):
        spark.sql(f"CREATE TABLE {log} (subscriber_id BIGINT, n_removed BIGINT, table_name STRING, version INT) USING parquet PARTITIONED BY (table_name, version)")
    # An interrupted run may have logged this version without storing it.
    spark.sql(f"ALTER TABLE {log} DROP IF EXISTS PARTITION (table_name = '{name}', version = {version})")
    counts = removed.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("n_removed"))
    counts.withColumns({"table_name": F.lit(name), "version": F.lit(version)}).write.insertInto(log)
    return not spark.table(log).where((F.col("table_name") == name) & (F.col("version") == version)).isEmpty()


def erase_left_subscribers(spark: SparkSession, database: str) -> DataFrame:
    """Erase subscribers with status 'left' from the tables of a database; returns the log of removed rows.

    A run after a crash at any point finishes the work and logs nothing twice. A run with nothing to erase writes no table.
    """
    log = f"`{database}`.erasure_log"
    stored = {name: f"`{database}`.{name}" for name in ERASURE_ORDER}
    for name, table in stored.items():
        gone, key = newest_rows(spark, stored["subscribers"]).where("status = 'left'").select("subscriber_id").distinct(), "subscriber_id"
        if name == "alert_sends":
            alerts = newest_rows(spark, stored["alert_outbox"]).join(gone, key, "left_semi")
            gone, key = alerts.select("alert_id", "subscriber_id").distinct(), "alert_id"
        rows, following = newest_rows(spark, table), _versions(spark, table)[-1] + 1
        if _log_removed(rows.join(gone, key), log, name, following):
            write_version(rows.join(gone, key, "left_anti").select(*rows.columns), database, name, following)
        for version in _versions(spark, table)[:-1]:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (version = {version}) PURGE")
    return spark.table(log).select(*LOG_COLUMNS)
