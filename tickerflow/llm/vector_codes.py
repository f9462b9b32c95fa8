"""Vectors compressed to one byte for each of their parts, with codebooks from Lloyd's algorithm.

A part belongs to the owner of its position, its codebook entry and a salt, and lies in that owner's files.
In each round owners add up the members that reside with them, which gives the new codebook. Members that
keep their entry stay where they are; only those that change it travel to their new owner. The salt spreads
an entry that many equal vectors share over several owners.

Components are whole numbers, so sums and distances are exact and don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.components import stored

#: Scaled components are held within this, so that squared distances fit 64 bits.
LIMIT = 1 << 27
OWNER = ["position", "entry", "salt"]


def _usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(F.col("vector").isNotNull() & finite)


def _cut(vectors: DataFrame, parts: int, width: int, scale: int) -> DataFrame:
    """A row for each part of each vector, with its components as whole numbers."""
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("vector")))
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice(filled, p * width + 1, F.lit(width)))
    return vectors.select("row", "key", "label", F.posexplode(pieces).alias("position", "part"))


def nearest(codebook: np.ndarray, position: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, the lowest if tied, and its squared distance."""
    entry, distance = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
    for p in np.unique(position):
        rows = np.flatnonzero(position == p)
        apart = np.zeros((len(rows), codebook.shape[1]), np.int64)
        for k in range(codebook.shape[2]):
            apart += (parts[rows, k, None] - codebook[p, None, :, k]) ** 2
        entry[rows] = apart.argmin(1)
        distance[rows] = apart.min(1)
    return entry, distance


def _with_nearest(members: DataFrame, codebook: np.ndarray) -> DataFrame:
    """The members with the entry that is nearest now and its distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            entry, distance = nearest(codebook, batch.column("position").to_numpy(), parts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(entry), pa.array(distance)], names=[*batch.schema.names, "nearest", "distance"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema.fields)
    return members.mapInArrow(assign, f"{fields}, nearest int, distance long")


def _settled(moving: DataFrame) -> DataFrame:
    """Members written to the files of the owner of their nearest entry."""
    at = moving.drop("entry", "distance").withColumnRenamed("nearest", "entry")
    return stored(at.repartition(*OWNER), "members")


def _means(members: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Entries replaced by the means of their members, rounded down; entries without members stay."""
    sums = [F.sum(F.col("part")[k]).alias(f"s{k}") for k in range(codebook.shape[2])]
    means = codebook.copy()
    for row in members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums).collect():  # one row for each entry
        means[row.position, row.entry] = [s // row.n for s in row[3:]]
    return means


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and place within the part.

    Returns key, label, code (binary, the entry of each part in a byte) and error (squared distance to the
    coded vector, in scaled components). Codebooks start from the vectors of the smallest keys, nulls last,
    `entries` (256 at most) or as many as there are.

    Vectors that are null, hold null or non-finite components, or differ in length from the one of the smallest
    key have no code and are left out. A last part that is short is filled up with zeros. Repeated rows are
    coded one by one. Scaled components beyond LIMIT count as LIMIT. An empty table gives an empty result.
    """
    usable = _usable(vectors, key, vector, label)
    seeds = [row.vector for row in usable.orderBy(F.col("key").asc_nulls_last(), "label", "vector").limit(entries).collect()]
    length = len(seeds[0]) if seeds else parts
    seeds = [seed for seed in seeds if len(seed) == length]
    width = max(1, -(-length // parts))
    start = np.zeros((max(1, len(seeds)), parts * width), np.int64)
    for row, seed in zip(start, seeds):
        row[:length] = np.floor(np.clip(np.array(seed, float) * scale, -LIMIT, LIMIT))
    codebook = start.reshape(-1, parts, width).transpose(1, 0, 2)

    owners = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // parts)
    numbered = usable.where(F.size("vector") == length).withColumn("row", F.monotonically_increasing_id())
    members = _cut(numbered, parts, width, scale).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(owners)).cast("int"))
    members = _settled(_with_nearest(members, codebook))
    for left in reversed(range(rounds)):
        codebook = _means(members, codebook)
        now = _with_nearest(members, codebook)
        if left:
            residents = now.where("nearest = entry").drop("nearest", "distance")
            members = residents.unionByName(_settled(now.where("nearest <> entry")))
    if not rounds:
        now = _with_nearest(members, codebook)
    in_order = F.sort_array(F.collect_list(F.struct("position", "nearest")))
    code = F.unhex(F.array_join(F.transform(in_order, lambda p: F.lpad(F.hex(p.nearest), 2, "0")), ""))
    coded = now.groupBy("row", "key", "label").agg(code.alias("code"), F.sum("distance").alias("error"))
    return coded.select("key", "label", "code", "error"), codebook
