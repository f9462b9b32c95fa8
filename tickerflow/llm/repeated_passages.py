"""Long passages that start anywhere else in the corpus, found exactly and removed byte by byte.

A suffix array would sort every position. Here positions are put in buckets and the buckets refined, as
in bucket-pointer refinement: strings that share a Q-gram share a bucket, and the identifier of a
longer string is made from the identifiers of its first part and of the part at a later offset.

- Each string of LENGTH bytes is represented by the least Q-gram in it. Neighbouring starts mostly
  share theirs, so a text becomes a few ranges of starts. Equal strings have the same Q-gram at the
  same place, so only ranges in one bucket can hold equal strings.
- A range whose whole bytes occur again is settled, and so is one alone in its bucket. What is left
  lies at the edges of passages. It is split into smaller ranges, whose buckets take over the identifiers
  made before, until single starts remain.

Counts are made before rows move, so a passage that a third of all documents share is one row for each
task. Identifiers have 64 bits and are only compared inside a bucket, which has 64 bits of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickerflow.llm.components import stored

LENGTH = 400
Q = 64
#: Starts in a range after each refinement; the first ranges are as long as they share a Q-gram.
SPLITS = (16, 1)
BLOCK = 1 << 18
PLACE_BITS = np.uint64(20)
PLACE_MASK = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
#: Random identifiers of single bytes.
BYTES = np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)

KEY = ["doc_id", "text_key", "context"]
RANGE = ["low", "high", "anchor", "bucket", "whole", "n"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix(left * np.uint64(0x94D049BB133111EB) + right)


def identifiers(data: np.ndarray) -> dict[int, np.ndarray]:
    """By length, the identifiers of the strings of 1, 2, 4 ... bytes at each start.

    Each is made from the identifiers of its first half and of the half at the later offset.
    """
    ids, size, factor = {1: BYTES[data]}, 1, 0x9E3779B97F4A7C15
    while size * 2 <= LENGTH and size * 2 <= len(data):
        ids[size * 2] = ids[size][:-size] * np.uint64(factor) + ids[size][size:]
        size, factor = size * 2, factor * factor % 2**64
    return ids


def string_ids(ids: dict[int, np.ndarray], starts: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the strings of any length, from two shorter ones that cover them."""
    size = max(k for k in ids if k <= length)
    return _pair(ids[size][starts], ids[size][starts + (length - size)])


def anchors(grams: np.ndarray, n: int) -> np.ndarray:
    """Place of the least Q-gram inside the string at each of n starts, the first one if tied."""
    width = LENGTH - Q + 1
    ranked = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
    ranked[: len(grams)] = (_mix(grams) & ~PLACE_MASK) | np.arange(len(grams), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)  # a sliding minimum is the least of two running ones over fixed blocks
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & PLACE_MASK).astype(np.int64)


def _table(*columns: np.ndarray) -> np.ndarray:
    return np.stack([c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64) for c in columns], 1)


def first_ranges(data: np.ndarray) -> np.ndarray:
    """Rows of RANGE for one text.

    Ranges that repeat inside the text come once with their number, and besides as settled rows, joined where
    they touch, with n = 0. So a text that repeats one word forever has few rows.
    """
    found = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        ids = identifiers(data[at : at + BLOCK + LENGTH - 1])
        anchor = anchors(ids[Q], min(BLOCK, len(data) - LENGTH + 1 - at))
        low = np.flatnonzero(np.diff(anchor, prepend=-1))
        high = np.append(low[1:], len(anchor)) - 1
        whole = _pair(_pair(string_ids(ids, low, LENGTH), string_ids(ids, high, LENGTH)), (high - low).astype(np.uint64))
        found.append(_table(low + at, high + at, anchor[low] + at, ids[Q][anchor[low]], whole, np.ones(len(low))))
    if not found:
        return np.zeros((0, len(RANGE)), np.int64)
    rows = np.concatenate(found)
    _, first, which, n = np.unique(rows[:, 4], return_index=True, return_inverse=True, return_counts=True)
    if len(first) == len(rows):
        return rows
    once, again = rows[first], rows[n[which] > 1]
    once[:, 5] = n
    starts = np.flatnonzero(np.append(True, again[1:, 0] != again[:-1, 1] + 1))
    settled = np.zeros((len(starts), len(RANGE)), np.int64)
    settled[:, 0], settled[:, 1] = again[starts, 0], again[np.append(starts[1:], len(again)) - 1, 1]
    return np.concatenate([once, settled])


def split_ranges(data: np.ndarray, at: np.ndarray, ranges: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of RANGE for smaller ranges, cut at multiples of `step` before the anchor, and the row each comes from.

    `data` holds the bytes of all ranges in a row, those of range i from at[i] on. All strings of a small range
    share their middle, and its identifier is the new bucket.
    """
    low, high, anchor, _, _, n = ranges.T
    ids = identifiers(data)
    owner = np.repeat(np.arange(len(ranges)), high - low + 1)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[owner]
    part = (anchor[owner] - start) // step
    first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(first[1:], len(part)) - 1
    of = owner[first]
    here = at[of] - low[of]
    ends = string_ids(ids, start[first] + here, LENGTH), string_ids(ids, start[last] + here, LENGTH)
    middle = string_ids(ids, anchor[of] - part[first] * step + here, LENGTH - step + 1)
    bucket = _pair(middle, (part[first] * 512 + step).astype(np.uint64))
    return _table(start[first], start[last], anchor[of], bucket, _pair(_pair(*ends), (last - first).astype(np.uint64)), n[of]), of


def _with_ranges(batch: pa.RecordBatch, ranges: np.ndarray, of: np.ndarray) -> pa.RecordBatch:
    columns = [batch.column(k).take(pa.array(of)) for k in KEY]
    columns += [pa.array(ranges[:, c].astype(np.int32 if c < 3 else np.int64)) for c in range(len(RANGE))]
    return pa.RecordBatch.from_arrays(columns, names=KEY + RANGE)


def _bytes(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return np.frombuffer(batch.column("data")[i].as_buffer(), np.uint8)


def _ranges_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [first_ranges(_bytes(batch, i)) for i in range(batch.num_rows)]
        yield _with_ranges(batch, np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found]))


def _smaller_ranges(step: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 1000):
                batch = whole_batch.slice(at, 1000)
                parts = [_bytes(batch, i) for i in range(batch.num_rows)]
                starts = np.cumsum([0, *map(len, parts)])[:-1]
                ranges = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in RANGE], 1)
                yield _with_ranges(batch, *split_ranges(np.concatenate(parts), starts, ranges, step))

    return split


def _emit(rows: DataFrame, function) -> DataFrame:
    types = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in KEY]
    return rows.mapInArrow(function, ", ".join([*types, "low int, high int, anchor int, bucket long, whole long, n long"]))


def _settle(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Ranges that occur again, and one range of each kind in the buckets that hold several kinds."""
    buckets = rows.groupBy("bucket").agg(F.sum("n").alias("in_bucket"), (F.min("whole") != F.max("whole")).alias("mixed")).where("in_bucket > 1")
    together = stored(rows.join(buckets, "bucket"), name)
    again = together.where("mixed").groupBy("bucket", "whole").agg(F.sum("n").alias("alike")).where("alike > 1").select("bucket", "whole")
    repeated = together.where("not mixed").drop("mixed").unionByName(together.where("mixed").drop("mixed").join(again, ["bucket", "whole"]))
    return repeated.select("doc_id", "text_key", "low", "high"), together.where("mixed").dropDuplicates(["bucket", "whole"])


def _with_bytes(ranges: DataFrame, source: DataFrame) -> DataFrame:
    """The bytes of all strings that start in each range, cut out of the source row that it came from."""
    held = source.select(F.col("doc_id").alias("held_id"), F.col("text_key").alias("held_key"), F.col("context").alias("held_context"), F.col("data").alias("held"))
    same = F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("text_key") == F.col("held_key")) & (F.col("context") == F.col("held_context"))
    data = F.substring("held", F.col("low") - F.col("context") + 1, F.col("high") - F.col("low") + LENGTH)
    return ranges.join(held, same).select("doc_id", "text_key", F.col("low").alias("context"), *RANGE, data.alias("data"))


def repeated_starts(texts: DataFrame) -> DataFrame:
    """doc_id, text_key, low, high: every start of a LENGTH-byte string that also starts elsewhere.

    Takes doc_id, text_key and the text as binary `data`. Ranges may overlap or touch.
    """
    source = texts.withColumn("context", F.lit(0))
    first = stored(_emit(source, _ranges_of_texts), "ranges")
    repeated, unsettled = _settle(first.where("n > 0"), "together")
    repeated = repeated.unionByName(first.where("n = 0").select("doc_id", "text_key", "low", "high"))
    for step in SPLITS:
        source = stored(_with_bytes(unsettled, source), "contexts")
        found, unsettled = _settle(stored(_emit(source, _smaller_ranges(step)), "ranges"), "together")
        repeated = repeated.unionByName(found)
    return repeated


def _kept(data: Column, spans: Column) -> Column:
    @pandas_udf("n_removed long, n_spans long, kept binary")
    def kept(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, all_spans):
            if spans is None or not len(spans):
                rows.append((0, 0, text))
                continue
            change = np.zeros(len(text) + 1, np.int32)
            np.add.at(change, [s["low"] for s in spans], 1)
            np.add.at(change, [s["high"] + LENGTH for s in spans], -1)
            covered = np.cumsum(change[:-1]) > 0
            rows.append((int(covered.sum()), int((np.diff(covered, prepend=False) & covered).sum()), np.frombuffer(text, np.uint8)[~covered].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return kept(data, spans)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes kept of every document.

    A byte goes if it lies in any LENGTH-byte string that also starts elsewhere, in the same document or
    another; that includes the first occurrence. Everything is judged on the input, not on what is left. Null
    texts count as empty. The kept bytes need not be valid UTF-8.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), data.alias("data"))
    spans = repeated_starts(texts).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans")
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")), "left")
    cut = joined.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), _kept(F.col("data"), F.col("spans")).alias("cut"))
    return cut.select("doc_id", "n_bytes", "cut.*")
