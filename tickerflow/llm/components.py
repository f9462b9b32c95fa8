"""Connected components of a graph held as an edge table, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written once to the session's shared folder and read back.

    What is built on it is never recomputed from the start, also not after the loss of an executor.
    """
    path = work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its smallest node.

    Every round hangs larger neighbours, then smaller ones, on the smallest neighbour of each node. Only
    edges are kept, never more than at the start, and rounds grow with the logarithm of a component's size.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_smallest(large), "a")
        small = small.select("b", "least").unionByName(small.select(F.col("a").alias("b"), "least")).where("b <> least").distinct()
        edges = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
