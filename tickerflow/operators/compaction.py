"""Merge the small files of a date-partitioned table without changing its rows.

The merged files of a date are written to a new folder, and the date is then pointed at it in the catalog. That
switch is one step, so a crash leaves either the old files or the new ones, never both or none. The old
files stay where they are, for readers that still use them, until the folder is cleaned up.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import work_dir

FILE_BYTES = 128 << 20


def date_files(spark: SparkSession, table: str, date_column: str) -> dict[str, set[str]]:
    """The files that the table consists of now, by date. Rows without a date belong to none."""
    spark.catalog.refreshTable(table)
    found: dict[str, set[str]] = {}
    for path in map(unquote, spark.table(table).inputFiles()):
        day = path.rsplit("/", 2)[1].removeprefix(f"{date_column}=")
        if day != "__HIVE_DEFAULT_PARTITION__":
            found.setdefault(day, set()).add(path)
    return found


def files_to_merge(spark: SparkSession, files: dict[str, set[str]], file_bytes: int = FILE_BYTES) -> dict[str, int]:
    """The dates with more files than they need, and how many they need."""
    several = {day: paths for day, paths in files.items() if len(paths) > 1}
    if not several:
        return {}
    folders = sorted({path.rsplit("/", 1)[0] for paths in several.values() for path in paths})
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)  # the content isn't read
    sizes = listed.groupBy(F.element_at(F.split("path", "/"), -2).alias("folder")).agg(F.sum("length").alias("n_bytes")).collect()
    needed = {row.folder.split("=", 1)[1]: max(1, -(-row.n_bytes // file_bytes)) for row in sizes}
    return {day: needed[day] for day in sorted(several) if needed[day] < len(several[day])}


def _merged(rows: DataFrame, date_column: str, needed: dict[str, int]) -> DataFrame:
    """The rows of the dates, each date dealt evenly over as many tasks as it needs files."""
    plan, first = [], 0
    for day, n in needed.items():
        plan.append((day, n, first))
        first += n
    dates = rows.sparkSession.createDataFrame(plan, "_day string, _files int, _first int")  # one row for each date
    place = F.col("_first") + F.pmod(F.xxhash64("_file", "_row"), F.col("_files")).cast("int")
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    placed = placed.join(F.broadcast(dates), F.col(date_column).cast("string") == F.col("_day"))
    return placed.repartitionById(first, place).select(*rows.columns)


def compact_table(spark: SparkSession, table: str, date_column: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the files of every date that has more than it needs; returns those dates.

    A date needs one file, or one for each `file_bytes`. A date that gets new files while it is merged stays as
    it is until the next run. A run after a complete one rewrites nothing.
    """
    done: set[str] = set()
    files = date_files(spark, table, date_column)
    while needed := files_to_merge(spark, files, file_bytes):
        folder = work_dir(spark, "merged")
        rows = spark.table(table).where(F.col(date_column).cast("string").isin(list(needed)))
        _merged(rows, date_column, needed).write.partitionBy(date_column).parquet(folder)
        now = date_files(spark, table, date_column)
        unchanged = [day for day in needed if now.get(day) == files[day]]
        for day in unchanged:
            spark.sql(f"ALTER TABLE {table} PARTITION (`{date_column}` = '{day}') SET LOCATION '{folder}/{date_column}={day}'")
        done |= set(unchanged)
        # Merged files are often smaller than the sum of the old ones, so they are measured once more.
        files = {day: paths for day, paths in date_files(spark, table, date_column).items() if day in unchanged}
    return sorted(done)
