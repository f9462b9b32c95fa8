"""Byte-level BPE: whole texts to token ids and back, with long texts pre-tokenised in parallel chunks.

A long text is cut into overlapping chunks that are pre-tokenised as rows of their own. Two neighbours
start at different places, but once both put a boundary at the same character they agree from there
on. The text is stitched at the first such boundary of each overlap, and every piece between two
stitches encodes on its own to exactly the ids of the whole text.

Token ids are kept as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the library sees it, in runs that it can't match in one go.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")
#: Text at the end of a chunk that may still change a boundary before it, e.g. a cut "'ll".
UNSURE = 4
#: Texts encoded before their ids leave the Python worker.
ROWS_AT_ONCE = 500


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), by_id


def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The ids of a text.

    The pattern takes white space up to a word as one match, but for its last character. Long runs are matched
    here, since the library would have to track back through them.
    """
    done, parts = 0, []
    for run in LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[done : run.start()], disallowed_special=()))
        parts.append(encoding._encode_single_piece(text[run.start() : stop]))
        done = stop
    parts.append(encoding.encode_to_numpy(text[done:], disallowed_special=()))
    return b"".join(np.asarray(part, "<u4").tobytes() for part in parts)


def boundaries(text: str, start: int, stop: int) -> list[int]:
    """Pre-token boundaries in text[start:stop] that follow a visible character.

    Only there does the text before the boundary split alike with and without the text after it.
    """
    cuts = (m.start() for m in regex.finditer(SPLIT_PATTERN, text[:stop + UNSURE]))
    return [b for b in cuts if max(start, 1) <= b < stop and not text[b - 1].isspace()]


def stitch(chunks: list[tuple[str, list[int], list[int]]], step: int) -> list[str]:
    """The pieces of a text, from its chunks in order: each a text, and its head and tail boundaries."""
    text = "".join(chunk[:step] for chunk, _, _ in chunks[:-1]) + chunks[-1][0]
    cuts = [0]
    for k in range(1, len(chunks)):
        common = {b + (k - 1) * step for b in chunks[k - 1][2]} & {b + k * step for b in chunks[k][1]}
        if not common:  # no agreement inside the overlap: what is left is one piece
            break
        cuts.append(min(common))
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", chunk_chars: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """`key` and binary `token_ids` of every row; null and empty texts have no tokens.

    Repeated rows stay repeated. Other columns are left out. The rank file is read here and sent
    along with the tasks, so executors don't need it.
    """
    ranks_file = Path(ranks_path).read_bytes()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = _encoding(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = pa.array([_ids(encoding, t) for t in part.column("text").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("key"), ids], names=["key", "token_ids"])

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["head"] = [boundaries(t, 0, overlap - UNSURE) for t in batch["chunk"]]
            batch["tail"] = [boundaries(t, chunk_chars, len(t) - UNSURE) for t in batch["chunk"]]
            yield batch

    def encode_pieces(group: pd.DataFrame) -> pd.DataFrame:
        encoding, _ = _encoding(ranks_file)
        group = group.sort_values("pos")
        pieces = stitch([(c, list(h), list(t)) for c, h, t in zip(group["chunk"], group["head"], group["tail"])], chunk_chars)
        return pd.DataFrame({"key": group["key"].iloc[:1], "copies": group["copies"].iloc[:1], "token_ids": [b"".join(_ids(encoding, p) for p in pieces)]})

    key_type = rows.schema["key"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars + overlap
    short = rows.where(~is_long).mapInArrow(encode_short, f"key {key_type}, token_ids binary")
    last = F.ceil((F.length("text") - overlap) / chunk_chars) - 1  # the last chunk is longer than an overlap
    chunks = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.substring("text", i.cast("int") * chunk_chars + 1, F.lit(chunk_chars + overlap)))
    long = (
        rows.where(is_long)
        .groupBy("key", "text")
        .agg(F.count("*").alias("copies"))
        .select(F.col("key").cast("string"), F.xxhash64("text").alias("text_key"), "copies", F.posexplode(chunks).alias("pos", "chunk"))
        .repartition("key", "text_key", "pos")
        .mapInPandas(pre_tokenise, f"key string, text_key long, copies long, pos int, chunk string, head array<int>, tail array<int>")
        .groupBy("key", "text_key")
        .applyInPandas(encode_pieces, "key string, copies long, token_ids binary")
        .select(F.col("key").cast(key_type), "token_ids", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
        .drop("copy")
    )
    return short.unionByName(long).withColumnRenamed("key", key)


def decode(token_ids: Column, ranks_path: str) -> Column:
    """The raw bytes of each row's tokens, concatenated. They need not be valid UTF-8."""
    ranks_file = Path(ranks_path).read_bytes()

    @arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        _, by_id = _encoding(ranks_file)
        done = [pa.array([], pa.binary())]
        for at in range(0, len(ids), ROWS_AT_ONCE):
            part = (np.frombuffer(i.as_buffer(), "<u4").tolist() for i in ids.slice(at, ROWS_AT_ONCE))
            done.append(pa.array([b"".join(map(by_id.__getitem__, i)) for i in part], pa.binary()))
        return pa.concat_arrays(done)

    return decoded(F.coalesce(token_ids, F.lit(b"")))
