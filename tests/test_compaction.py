"""Merging small files: the rows stay, one file is left for each date, and a crash changes nothing."""

import uuid

import pytest
from pyspark.sql import functions as F

from tickerflow.operators import compaction
from tickerflow.session import work_dir


@pytest.fixture
def table(spark):
    name = f"merge_{uuid.uuid4().hex[:8]}"
    rows = spark.range(3_000).select(
        F.col("id"), F.when(F.col("id") % 7 > 0, F.col("id") / 3).alias("price"), F.when(F.col("id") % 5 > 0, F.lit(float("nan"))).alias("gap"),
        F.when(F.col("id") % 100 > 0, F.date_add(F.lit("2025-01-01"), (F.col("id") % 3).cast("int"))).alias("day"),
    )
    spark.createDataFrame([], rows.schema).write.partitionBy("day").option("path", f"{work_dir(spark, 'merge')}/a b").saveAsTable(name)
    for part in range(3):
        rows.where(F.col("id") % 3 >= part).repartition(4).write.insertInto(name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def _rows(spark, table):
    return sorted(str(tuple(r)) for r in spark.table(table).collect())


def test_one_file_is_left_for_each_date_and_a_second_run_rewrites_nothing(spark, table):
    before = _rows(spark, table)
    assert compaction.compact_table(spark, table, "day") == ["2025-01-01", "2025-01-02", "2025-01-03"]
    files = compaction.date_files(spark, table, "day")
    assert [len(paths) for paths in files.values()] == [1, 1, 1] and _rows(spark, table) == before
    assert compaction.compact_table(spark, table, "day") == [] and compaction.date_files(spark, table, "day") == files
    spark.range(5).selectExpr("id", "1D", "2D", "date'2025-01-02'").write.insertInto(table)
    assert compaction.compact_table(spark, table, "day") == ["2025-01-02"] and len(_rows(spark, table)) == len(before) + 5


def test_large_dates_keep_several_files(spark, table):
    before = _rows(spark, table)
    compaction.compact_table(spark, table, "day", file_bytes=6_000)
    files = compaction.date_files(spark, table, "day")
    assert all(len(paths) > 1 for paths in files.values()) and _rows(spark, table) == before
    assert compaction.files_to_merge(spark, files, 6_000) == {}


def test_a_crash_before_the_switch_changes_nothing(spark, table, monkeypatch):
    before, files = _rows(spark, table), compaction.date_files(spark, table, "day")
    calls = []

    def failing(*args):
        calls.append(args)
        if len(calls) > 1:
            raise RuntimeError("made up for the test")
        return files

    monkeypatch.setattr(compaction, "date_files", failing)
    with pytest.raises(RuntimeError):
        compaction.compact_table(spark, table, "day")
    monkeypatch.undo()
    assert compaction.date_files(spark, table, "day") == files and _rows(spark, table) == before
    assert len(compaction.compact_table(spark, table, "day")) == 3 and _rows(spark, table) == before


def test_a_date_that_grows_meanwhile_keeps_its_new_rows(spark, table, monkeypatch):
    before, write = len(_rows(spark, table)), compaction._merged

    def merged_late(rows, *args):
        made = write(rows, *args).checkpoint()
        spark.range(5).selectExpr("id", "1D", "2D", "date'2025-01-02'").write.insertInto(table)
        return made

    monkeypatch.setattr(compaction, "_merged", merged_late)
    assert compaction.compact_table(spark, table, "day") == ["2025-01-01", "2025-01-03"]
    assert len(_rows(spark, table)) == before + 5
