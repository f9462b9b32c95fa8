"""Near-duplicate documents: a similarity join on word n-grams by MinHash bands.

Documents with the same set of n-grams form one class, so copies cost nothing after the first step. Each
class has a MinHash signature cut into bands; classes that share a band may be alike. Bands and rows are
chosen for the recall wanted at the threshold. Linked candidates are then brought together, in blocks
of bounded size, and compared on their full n-gram sets. A block returns link counts and one edge for
each member, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickerflow.llm.components import connected_components, stored

WORDS = 5
MOST_HASHES = 128
BLOCK_NGRAMS = 2_000_000
TEXT_BLOCK = 1 << 20

IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
POWERS = np.multiply.accumulate(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def bands_and_rows(threshold: float, recall: float) -> tuple[int, int]:
    """Most rows a band, so fewest false candidates, with which MOST_HASHES hashes still reach the recall."""
    for rows in range(MOST_HASHES, 0, -1):
        bands = ceil(log(1 - recall) / log(1 - threshold**rows)) if threshold**rows < 1 else 1
        if bands * rows <= MOST_HASHES:
            return bands, rows
    raise ValueError("no bands reach this recall at this threshold")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    inside = IS_WORD[data]
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(first):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(inside)[first] - 1
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff([*starts, len(letters)]))
    return _mix(np.add.reduceat(letters * POWERS[place % len(POWERS)], starts))


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of WORDS words. Letter case, punctuation and white space don't matter.

    A text of fewer words is one n-gram, and one without words is hashed as it stands.
    """
    raw = (text or "").lower().encode("utf-8", "replace")
    parts, at = [], 0
    while at < len(raw):
        end = at + TEXT_BLOCK
        while end < len(raw) and IS_WORD[raw[end]]:  # a block ends between words
            end += 1
        parts.append(_word_hashes(np.frombuffer(raw[at:end], np.uint8)))
        at = end
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(words):
        return np.frombuffer(hashlib.blake2b(raw, digest_size=8).digest(), np.uint64)
    width = min(WORDS, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x94D049BB133111EB) + words[k : k + len(total)]
    return np.unique(_mix(total))


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band: its rows are the least n-gram hashes under as many different orders."""
    multipliers = _multipliers(bands * rows)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 512):
        np.minimum(least, (grams[at : at + 512, None] * multipliers).min(0), out=least)
    total = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        total = _mix(total * np.uint64(0x94D049BB133111EB) + row)
    return total.view(np.int64)


def _signature(text: Column, bands: int, rows: int) -> Column:
    @pandas_udf("key long, n_grams int, bands array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            grams = ngrams(text)
            key = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)
            found.append((key, len(grams), band_hashes(grams, bands, rows)))
        return pd.DataFrame(found, columns=["key", "n_grams", "bands"])

    return signature(text)


def _grams(text: Column) -> Column:
    @pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).tobytes() for t in texts], dtype=object)

    return grams(text)


def link_block(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set and the first set of its component, for sets of n-grams in one block.

    A set links to all copies of every other set that is at least as similar as the threshold. With `side`,
    only sets on different sides are compared. Sets whose sizes differ too much are skipped unseen.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    side = None if side is None else side[order]
    sizes = np.array([len(s) for s in sets])
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(vocabulary), np.uint8)
    links, label, weight = np.zeros(len(sets), np.int64), np.arange(len(sets)), copies[order]
    for i in range(len(sets)):
        end = np.searchsorted(sizes, sizes[i] / threshold, "right")
        if end <= i + 1:
            continue
        mine = flat[starts[i] : starts[i + 1]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[flat[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1], dtype=np.int64)
        marked[mine] = 0
        alike = shared >= threshold * (sizes[i] + sizes[i + 1 : end] - shared) - 1e-9
        if side is not None:
            alike &= side[i + 1 : end] != side[i]
        partners = np.flatnonzero(alike) + i + 1
        if len(partners):
            links[i] += weight[partners].sum()
            links[partners] += weight[i]
            joined = np.unique(np.append(label[partners], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    back = np.argsort(order)
    return links[back], order[label][back]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """doc_id, text_key, group, class_id and n_links of every document.

    Documents joined by links, directly or through others, share a group, and class_id is the least doc_id in
    it. Rows that share a doc_id but not the text are told apart by text_key.
    n_links counts the other documents whose n-gram sets have a Jaccard similarity of `threshold` or more,
    copies included. A pair just at the threshold is found with probability `recall`, more similar ones with
    more. Null texts count as empty, and texts without words are alike only if they are equal.
    """
    bands, rows = bands_and_rows(threshold, recall)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed = stored(texts.select("doc_id", "text_key", _signature(F.col("text"), bands, rows).alias("s")).select("doc_id", "text_key", "s.*"), "signatures")
    classes = signed.groupBy("key", "n_grams", "bands").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("first"))
    classes = stored(classes.select("key", "n_grams", "bands", "copies", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_text")), "classes")

    banded = classes.select("key", F.posexplode("bands").alias("band", "hash"))
    heads = banded.groupBy("band", "hash").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(heads, ["band", "hash"]).select(F.col("key").alias("a"), F.col("head").alias("b"))
    gathered = stored(connected_components(candidates), "candidates")

    blocks = F.ceil(F.sum("n_grams") / BLOCK_NGRAMS).cast("int").alias("blocks")
    placed = classes.join(gathered, F.col("key") == F.col("node"))
    placed = placed.join(placed.groupBy("component").agg(blocks), "component").select("key", "copies", "first_id", "first_text", "component", "blocks")
    sets = (
        texts.join(placed, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_text")))
        .select("key", "copies", "component", "blocks", _grams(F.col("text")).alias("grams"))
        .withColumn("mine", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key")
        side = group["mine"].to_numpy() if group["mine"].nunique() > 1 else None
        crossing = group["one"].iloc[0] != group["two"].iloc[0]
        if len(group) < 2 or (crossing and side is None):
            return pd.DataFrame({"key": group["key"], "head": group["key"], "links": 0})
        links, label = link_block([np.frombuffer(g, np.uint64) for g in group["grams"]], group["copies"].to_numpy(), side, threshold)
        return pd.DataFrame({"key": group["key"], "head": group["key"].to_numpy()[label], "links": links})

    linked = stored(
        sets.withColumns({"one": F.least("mine", "other"), "two": F.greatest("mine", "other")})
        .groupBy("component", "one", "two")
        .applyInPandas(compare, "key long, head long, links long"),
        "links",
    )
    groups = connected_components(linked.select(F.col("key").alias("a"), F.col("head").alias("b")))
    counts = linked.groupBy("key").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("group", F.coalesce("component", "key"))
    least = named.groupBy("group").agg(F.min("first_id").alias("class_id"))
    result = named.join(least, "group").select("key", "group", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key", "key").join(result, "key").drop("key")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the least doc_id stays, once."""
    found = near_duplicates(docs)
    first = found.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    first = first.select(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key"))
    here = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(F.col("first_id")) & (here == F.col("first_key")))
    return kept.dropDuplicates(["first_id", "first_key"]).select(*(docs[c] for c in docs.columns))
