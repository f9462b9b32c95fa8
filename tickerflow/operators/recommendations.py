"""Ticker suggestions: what the followers of a subscriber's tickers follow besides.

The number of common followers of two tickers is a matrix product over all follows, and a subscriber's scores
are the sum of its rows for the tickers that they follow. Both run as blocked products with numpy. Followers are
counted inside each batch before anything is shuffled, so a ticker that everybody follows is one number for
each other ticker and batch, and no row per subscriber and pair of tickers is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import checkpoint_root

#: Subscribers in one product, tickers in one block, and subscribers scored together by one task.
BATCH, BLOCK, GROUP = 2_048, 1_024, 200_000


def _placed(lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tickers of the lists in order, and for each item of a list its row and its ticker's place."""
    names, place = np.unique(np.concatenate([*lists, np.array([], object)]).astype(object), return_inverse=True)
    return names, np.repeat(np.arange(len(lists)), lists.map(len)), place


def _common_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in batches:
        for at in range(0, len(whole), BATCH):
            lists = whole["tickers"].iloc[at : at + BATCH]
            names, row, place = _placed(lists)
            blocks = []
            for low in range(0, len(names), BLOCK):
                inside = (place >= low) & (place < low + BLOCK)
                block = np.zeros((len(lists), min(BLOCK, len(names) - low)), np.float32)
                block[row[inside], place[inside] - low] = 1
                blocks.append(block)
            for i, left in enumerate(blocks):
                for j, right in enumerate(blocks):
                    common = left.T @ right
                    a, b = np.nonzero(common)
                    yield pd.DataFrame({"ticker": names[a + i * BLOCK], "other": names[b + j * BLOCK], "n_common": common[a, b].astype(np.int64)})


def common_followers(lists: DataFrame) -> DataFrame:
    """Followers that two different tickers have in common, for all pairs with any; `lists` holds arrays of tickers."""
    counted = lists.select("tickers").mapInPandas(_common_in_batches, "ticker string, other string, n_common long")
    return counted.where("ticker <> other").groupBy("ticker", "other").agg(F.sum("n_common").alias("n_common"))


def _best(k: int):
    def best(lists: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"subscriber_id": pd.Series([], dtype="int64"), "ticker": pd.Series([], dtype=object), "score": pd.Series([], dtype="int64")})]
        others, column = np.unique(common["other"].to_numpy(object), return_inverse=True)
        tickers, line = np.unique(common["ticker"].to_numpy(object), return_inverse=True)
        if not len(lists) or not len(others):
            return found[0]
        matrix = np.zeros((len(tickers) + 1, len(others)), np.int64)  # the last line is for tickers without common followers
        matrix[line, column] = common["n_common"]
        for at in range(0, len(lists), BATCH):
            part = lists.iloc[at : at + BATCH]
            names, row, place = _placed(part["tickers"])
            known = pd.Index(tickers).get_indexer(names)
            scores = np.add.reduceat(matrix[known[place]], np.flatnonzero(np.diff(row, prepend=-1)))
            own = pd.Index(others).get_indexer(names)[place]
            scores[row[own >= 0], own[own >= 0]] = 0
            ranked = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # columns are in order of their names
            top = np.take_along_axis(scores, ranked, 1)
            who, rank = np.nonzero(top)
            found.append(pd.DataFrame({"subscriber_id": part["subscriber_id"].to_numpy()[who], "ticker": others[ranked[who, rank]], "score": top[who, rank]}))
        return pd.concat(found[1:])

    return best


def ticker_recommendations(follows: DataFrame, k: int = 5) -> DataFrame:
    """The k tickers that each subscriber doesn't follow and that score highest, ties by name.

    Takes one row for each subscriber and ticker. A ticker scores the followers that it has in common with each
    ticker of the subscriber. Subscribers are dealt out in groups, and the tickers to suggest in blocks.
    """
    checkpoint_root(follows.sparkSession)
    lists = follows.groupBy("subscriber_id").agg(F.sort_array(F.collect_set("ticker")).alias("tickers")).checkpoint()
    common = common_followers(lists).checkpoint()
    size = lists.agg(F.count("*").alias("lists")).first().lists, common.agg(F.count_distinct("other").alias("n")).first().n
    n_groups, n_blocks = max(1, -(-size[0] // GROUP)), max(1, -(-size[1] // BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lists.withColumn("group", F.pmod(F.xxhash64("subscriber_id"), F.lit(n_groups)).cast("int")).withColumn("block", every(n_blocks))
    pieces = common.withColumn("block", F.pmod(F.xxhash64("other"), F.lit(n_blocks)).cast("int")).withColumn("group", every(n_groups))
    together = dealt.groupBy("group", "block").cogroup(pieces.groupBy("group", "block"))
    found = together.applyInPandas(_best(k), "subscriber_id long, ticker string, score long")
    rank = F.row_number().over(Window.partitionBy("subscriber_id").orderBy(F.desc("score"), "ticker"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("subscriber_id", "rank", "ticker", "score")
