"""Raw documents to training tokens: filter by quality, drop near-duplicates and benchmark leaks, mask personal data, encode.

Each stage takes a session, the documents that the stage before left, and the folder of the tables.
All but the last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.byte_bpe import encode
from tickerflow.llm.components import stored
from tickerflow.llm.decontamination import without_items
from tickerflow.llm.near_duplicates import keep_one_of_each_group
from tickerflow.llm.personal_data import find_personal_data, mask_personal_data
from tickerflow.llm.quality import fit_quality, quality_score
from tickerflow.llm.text_jobs import documents, ranks_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), network) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind. n_chars follows the new text."""
    found = F.struct(find_personal_data(F.col("text")).alias("spans"))
    masked = docs.withColumn("_found", found).withColumn("text", mask_personal_data(F.col("text"), F.col("_found.spans"))).drop("_found")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids (little-endian unsigned 32-bit integers) and their number."""
    return encode(docs, ranks_path()).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents. Each result is written before the next stage reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
