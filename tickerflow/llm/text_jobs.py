"""Jobs over the stored documents and pages that treat each text on its own.

Each takes a session and the folder of the tables and returns one lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.byte_bpe import decode, encode
from tickerflow.llm.fill_in_middle import digest_of, original_pieces, rearranged, text_of
from tickerflow.llm.language_id import fit_languages, language_of
from tickerflow.llm.language_id import is_held_out as language_held_out
from tickerflow.llm.main_text import extract_main_text
from tickerflow.llm.personal_data import KINDS as PERSONAL_KINDS
from tickerflow.llm.personal_data import find_personal_data
from tickerflow.llm.quality import fit_quality, quality_score
from tickerflow.llm.quality import is_held_out as quality_held_out
from tickerflow.llm.secret_scan import find_secrets
from tickerflow.llm.spans import count_rule_spans, rule_spans, spans_text
from tickerflow.llm.toxicity import fit_toxicity, toxicity_score
from tickerflow.llm.toxicity import is_held_out as toxicity_held_out

RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The multilingual rank file in `tokenizer_dir`, which the environment variable TOKENIZER_DIR names by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def _span_report(docs: DataFrame, spans, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the spans that fixed patterns determine, then all spans as text."""
    found = docs.select("doc_id", spans.alias("spans"))
    digest = F.sha2(spans_text(rule_spans(F.col("spans"))), 256)
    return found.select("doc_id", *(count_rule_spans(F.col("spans"), k).alias(f"n_{k}") for k in kinds), digest.alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document."""
    return _span_report(documents(spark, folder), find_personal_data(F.col("text")), PERSONAL_KINDS)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, cloud keys, hex strings, signed tokens and private keys of every document."""
    return _span_report(documents(spark, folder), find_secrets(F.col("text")), ("assign", "access", "hex"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    path = ranks_path(tokenizer_dir)
    encoded = encode(documents(spark, folder), path)
    ids = F.col("token_ids")
    return encoded.select("doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2(decode(ids, path), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a network trained on the labels that aren't held out."""
    docs = documents(spark, folder)
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", quality_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from classifiers trained on the languages that aren't held out."""
    docs = documents(spark, folder)
    found = docs.select("doc_id", language_held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.ambiguous").alias("ambiguous"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text restored from it."""
    cut = rearranged(documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    made = cut.withColumns({"output_sha256": digest_of(F.col("text"), F.col("pieces")), "output": text_of(F.col("text"), F.col("pieces"))})
    restored = digest_of(F.col("output"), original_pieces(F.col("output"), F.col("form")))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", restored.alias("restored_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from terms learned on the labels that aren't held out."""
    docs = documents(spark, folder)
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", toxicity_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
