"""Language of a text by error-correcting output codes over byte n-grams.

Each language gets a codeword of signs. One binary classifier for each bit learns to tell the languages
with a plus from those with a minus. For a new text, the language whose codeword loses least against
the classifiers' margins wins, so single wrong bits are outvoted. A near tie is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BUCKETS = 1 << 13
UNKNOWN = "und"
BLOCK = 1 << 20
#: ASCII bytes that aren't letters count as spaces.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageCodes:
    """languages[i] has the signs code[i]; weights[:, b] is the classifier of bit b."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def has_letter(text: str) -> bool:
    """True if any character is a letter; fractions and raised digits aren't."""
    return any(map(str.isalpha, text))


def ngram_shares(text: str) -> np.ndarray:
    """Hashed counts of the three-byte n-grams in the whole text, scaled to unit length."""
    data = b" " + text.lower().encode("utf-8", "replace") + b" "
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data) - 2, BLOCK):
        b = FOLD[np.frombuffer(data[at : at + BLOCK + 2], np.uint8)]
        hashed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        counts += np.bincount(hashed >> np.uint32(19), minlength=BUCKETS)
    shares = np.sqrt(counts)
    return shares / np.linalg.norm(shares)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Signs for n languages: of many random codes, the one whose closest two rows are furthest apart."""
    if n < 2:
        return np.ones((n, 1))
    bits, draw, best = max(7, ceil(6 * log2(n))), np.random.default_rng(seed), (-1, np.ones((n, 1)))
    for _ in range(300):
        code = draw.choice([-1.0, 1.0], (n, bits))
        if (np.abs(code.sum(0)) == n).any():
            continue  # a bit that all languages share teaches nothing
        apart = ((bits - code @ code.T) / 2 + np.eye(n) * bits).min()
        if apart > best[0]:
            best = (apart, code)
    return best[1]


def train(texts: list[str], languages: list[str], rounds: int = 150, rate: float = 30.0, penalty: float = 1e-5) -> LanguageCodes:
    """Fit one logistic classifier for each bit by gradient descent. Without rows, nothing is known."""
    known = sorted(set(languages))
    code = codewords(len(known))
    if not texts:
        return LanguageCodes([], code, np.zeros((BUCKETS, 1)), np.zeros(1))
    shares = np.array([ngram_shares(t) for t in texts], np.float32)
    row = np.array([known.index(x) for x in languages])
    target = (code[row] + 1) / 2
    each = (1 / np.bincount(row)[row] / len(known))[:, None]  # languages count alike, however many rows they have
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1])
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-(shares @ weights + bias))) - target) * each
        weights -= rate * (shares.T @ error.astype(np.float32) + penalty * weights)
        bias -= error.sum(0)
    return LanguageCodes(known, code, weights, bias)


def identify(codes: LanguageCodes, text: str | None, tie: float = 0.1) -> tuple[str, float, bool]:
    """Language, its probability among the known ones, and whether a second one is within `tie` of it."""
    if not text or not codes.languages or not has_letter(text):
        return UNKNOWN, 0.0, True
    margins = ngram_shares(text) @ codes.weights + codes.bias
    loss = (np.abs(margins) * np.logaddexp(0, -codes.code * margins)).sum(1)  # sure bits weigh more
    chance = np.exp(loss.min() - loss)
    chance /= chance.sum()
    best = int(chance.argmax())
    return codes.languages[best], float(chance[best]), bool(len(chance) > 1 and chance[best] - np.partition(chance, -2)[-2] < tie)


def is_held_out(key: Column) -> Column:
    """Rows kept out of training: a quarter of all, by a checksum of the key. Null keys are never trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, max_rows: int = 2_000, max_chars: int = 50_000) -> LanguageCodes:
    """Train on documents with a language that aren't held out.

    The sample is bounded: `max_rows` rows shared evenly by the languages, picked by a hash of the key, and
    of those the texts of up to `max_chars` characters, each one whole.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "lang")
    n_languages = usable.agg(F.count_distinct("lang")).first()[0]
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= max(10, max_rows // max(1, n_languages))).collect()
    ids = [row.doc_id for row in picked]
    texts = docs.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & (F.length("text") <= max_chars)).select("doc_id", "text", "lang").limit(2 * len(ids)).collect() if ids else []
    texts = sorted(row for row in texts if has_letter(row.text))
    return train([row.text for row in texts], [row.lang for row in texts])


def language_of(text: Column, codes: LanguageCodes) -> Column:
    """Struct of lang, score and ambiguous for each whole text; `und` for null and texts without letters."""

    @pandas_udf("lang string, score double, ambiguous boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(codes, t) for t in texts], columns=["lang", "score", "ambiguous"])

    return language(text)
