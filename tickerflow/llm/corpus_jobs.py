"""Jobs that compare the stored documents with each other or with benchmark items, or vectors with a codebook.

Each takes a session and the folder of the tables and returns one lazy DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.components import stored
from tickerflow.llm.decontamination import find_items
from tickerflow.llm.near_duplicates import near_duplicates
from tickerflow.llm.repeated_passages import remove_repeated_passages
from tickerflow.llm.spot_signatures import edited_neighbours
from tickerflow.llm.text_jobs import documents
from tickerflow.llm.vector_codes import compress


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited text and its likeness to the next document."""
    return edited_neighbours(documents(spark, folder), int(spark.conf.get("spark.sql.shuffle.partitions")))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and the number of documents it is linked to."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "class_id", "n_links")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes with passages that occur elsewhere, and a digest of what stays."""
    return remove_repeated_passages(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector in hex, its error, the error of all vectors with its label, and a digest of the codebooks.

    label_error is null where the sum doesn't fit 64 bits.
    """
    codes, codebook = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = stored(codes, "codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebook.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select(F.col("key").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
