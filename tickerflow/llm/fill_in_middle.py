"""Documents rearranged for fill-in-the-middle training, held as piece tables.

A document is a list of descriptors (buffer, start, length) over two buffers that never change: its text
and the sentinels. Cutting splits the descriptor of the text, an arrangement puts the pieces and sentinels
in another order, and the inverse order restores the text. Texts are only put together where they are asked
for; digests read one piece after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The second buffer. The first one is the text.
SENTINELS = PREFIX + SUFFIX + MIDDLE
TEXT_BUFFER, SENTINEL_BUFFER = 0, 1
#: Parts of the document by their place in the output. Each follows its sentinel.
ARRANGEMENTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL = (PREFIX, MIDDLE, SUFFIX)
STEP = 1 << 20


def _piece(buffer: int, start: Column, length: Column) -> Column:
    return F.struct(F.lit(buffer).alias("buffer"), start.cast("int").alias("start"), length.cast("int").alias("length"))


def _end_of_line(text: Column, n: Column) -> Column:
    """Characters up to the end of the n-th line, its line break included."""
    return F.when(n == 0, 0).otherwise(F.least(F.length(text), F.length(F.call_function("substring_index", text, F.lit("\n"), n)) + 1))


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on nothing but the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearranged(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """The documents with n_lines, form, prefix_chars, middle_chars and pieces, the descriptors of the output.

    Two cuts between lines, drawn from the key, give a prefix, a middle and a suffix, each possibly empty.
    `percent` of the documents are rearranged, of which `suffix_first` percent have the suffix first (spm), the
    others the prefix (psm). Empty and null texts and those that hold a sentinel stay as they are: their form is
    plain and both lengths are null. Columns of these names are replaced. Repeated rows are cut alike; null keys
    count as empty ones.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    breaks = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit("")))
    lines = breaks + F.when((whole != "") & ~whole.endswith("\n"), 1).otherwise(0)
    one, two, chosen, order = _draws(F.col(key), seed)
    plain = (whole == "") | F.greatest(*(F.instr(whole, s) for s in ORIGINAL)).cast("boolean") | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    steps = docs.withColumns({"n_lines": lines.cast("long"), "form": form})
    cuts = F.sort_array(F.array(*(F.pmod(h, F.col("n_lines") + 1).cast("int") for h in (one, two))))
    steps = steps.withColumn("_cuts", F.when(F.col("form") != "plain", F.transform(cuts, lambda n: _end_of_line(whole, n))))
    first, second = F.col("_cuts")[0], F.col("_cuts")[1]
    parts = {
        PREFIX: _piece(TEXT_BUFFER, F.lit(0), first),
        MIDDLE: _piece(TEXT_BUFFER, first, second - first),
        SUFFIX: _piece(TEXT_BUFFER, second, F.length(whole) - second),
    }
    mark = lambda s: _piece(SENTINEL_BUFFER, F.lit(SENTINELS.index(s)), F.lit(len(s)))
    pieces = F.array(_piece(TEXT_BUFFER, F.lit(0), F.length(whole)))
    for name, arrangement in ARRANGEMENTS.items():
        pieces = F.when(F.col("form") == name, F.array(*(p for s in arrangement for p in (mark(s), parts[s])))).otherwise(pieces)
    return steps.withColumns({"prefix_chars": first.cast("long"), "middle_chars": (second - first).cast("long"), "pieces": pieces}).drop("_cuts")


def original_pieces(output: Column, form: Column) -> Column:
    """Descriptors over an output that give the document's text, found from the sentinels in the output."""
    pieces = F.array(_piece(TEXT_BUFFER, F.lit(0), F.length(output)))
    for name, arrangement in ARRANGEMENTS.items():
        at = {s: F.instr(output, s) - 1 for s in arrangement}
        stop = dict(zip(arrangement, [*(at[s] for s in arrangement[1:]), F.length(output)]))
        parts = [_piece(TEXT_BUFFER, at[s] + len(s), stop[s] - at[s] - len(s)) for s in ORIGINAL]
        pieces = F.when(form == name, F.array(*parts)).otherwise(pieces)
    return pieces


def stream(text: str | None, pieces: list) -> Iterator[str]:
    """The text of all pieces in a row, in stretches of bounded length."""
    buffers = {TEXT_BUFFER: text or "", SENTINEL_BUFFER: SENTINELS}
    for piece in pieces:
        start, stop = piece["start"], piece["start"] + piece["length"]
        for at in range(start, stop, STEP):
            yield buffers[piece["buffer"]][at : min(at + STEP, stop)]


def text_of(text: Column, pieces: Column) -> Column:
    """The text that the pieces describe."""

    @pandas_udf("string")
    def joined(texts: pd.Series, tables: pd.Series) -> pd.Series:
        return pd.Series(["".join(stream(t, p)) for t, p in zip(texts, tables)], dtype=object)

    return joined(text, pieces)


def digest_of(text: Column, pieces: Column) -> Column:
    """SHA-256 of the text that the pieces describe, in lower-case hex, without putting it together."""

    @pandas_udf("string")
    def digested(texts: pd.Series, tables: pd.Series) -> pd.Series:
        found = []
        for text, pieces in zip(texts, tables):
            digest = hashlib.sha256()
            for part in stream(text, pieces):
                digest.update(part.encode())
            found.append(digest.hexdigest())
        return pd.Series(found, dtype=object)

    return digested(text, pieces)
