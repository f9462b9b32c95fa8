"""Benchmark items inside documents, by a prefix-filtered join with DataFrame functions alone.

A benchmark item is searched for window by window. A window can only occur where its rarest word does,
so that word is its prefix: document words are joined with the prefixes, and the few meetings are
checked for room before and after (position and length) and then word by word.

A benchmark of usual size is sent to every task, so documents aren't shuffled. The words of a larger one meet those
of the documents in a shuffle, which moves a document's key, a word and its place, but never its text.
Only documents that met a prefix are then looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but letters and digits separates words; all other characters belong to them.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10
#: Up to so many windows, each of some 100 bytes, are sent to every task.
MOST_SENT = 200_000


def _words(text: Column) -> Column:
    """Words in their own letter case; the first and last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR)


def _n_words(words: Column) -> Column:
    return F.size(words) - (words[0] == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")


def item_windows(items: DataFrame) -> DataFrame:
    """Every distinct window of WINDOW item words in lower case, with the ids of its items; an item of fewer words is one window."""
    words = items.select("item_id", F.filter(_words(F.translate("text", UPPER, LOWER)), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def with_prefix(windows: DataFrame, docs: DataFrame, few: bool) -> DataFrame:
    """Each window with its rarest word over all documents, and that word's offset."""
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word")).withColumn("word", F.lower("word"))
    seen = docs.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
    if few:
        seen = seen.join(F.broadcast(placed.select("word").distinct()), "word")
    counted = placed.join(seen.groupBy("word").count(), "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    return counted.groupBy("window", "items").agg(rarest).select("items", F.array_join("window", " ").alias("window"), F.size("window").alias("length"), "rarest.word", "rarest.offset")


def _occurrences(keyed: DataFrame, prefixes: DataFrame, few: bool) -> DataFrame:
    """doc_id, text_key, start, length and items of every window found in a document."""
    start = F.col("at") - F.col("offset")
    same = F.translate(F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " "), UPPER, LOWER) == F.col("window")
    room = (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("words"))
    if few:
        places = keyed.select("*", F.posexplode("words").alias("at", "found"))
        met = places.join(F.broadcast(prefixes), F.lower("found") == F.col("word")).withColumn("start", start)
        return met.where(room & same)
    places = keyed.select("doc_id", "text_key", F.posexplode("words").alias("at", "found")).select("doc_id", "text_key", "at", F.lower("found").alias("word"))
    met = places.join(prefixes, "word").select(F.col("doc_id").alias("met_id"), F.col("text_key").alias("met_key"), start.alias("start"), "length", "window", "items")
    return keyed.join(met, F.col("doc_id").eqNullSafe(F.col("met_id")) & (F.col("text_key") == F.col("met_key")) & room & same)


def find_items(docs: DataFrame, items: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """doc_id, text_key, n_words, n_hit, and the sorted ids of the items with a window in the document.

    Only A-Z are put in lower case. n_hit counts words inside any occurrence of a window. Null and empty
    texts have no words. Repeated rows stay repeated; rows that share a doc_id but not the text are told apart.
    More than `most_sent` windows are shuffled; the result is the same.
    """
    windows = item_windows(items)
    few = windows.limit(most_sent + 1).count() <= most_sent
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    found = _occurrences(keyed, with_prefix(windows, docs, few), few)
    hits = found.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s.stop - F.greatest(s.start, acc["to"]))).alias("n"), F.greatest(acc["to"], s.stop).alias("to")),
    )["n"]
    found = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.alias("n_hit"), "items")
    counted = keyed.select("doc_id", "text_key", _n_words(F.col("words")).cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        F.array_sort(F.coalesce("items", F.array().cast("array<bigint>"))).alias("items"),
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no window of any item occurs."""
    hit = find_items(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(F.col("hit_id")) & (F.xxhash64(docs["text"]) == F.col("hit_key")), "left_anti")
