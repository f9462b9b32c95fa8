"""Return correlation between tickers: the five most correlated partners of every ticker.

Every pair of tickers needs its own Pearson correlation over the dates both
traded, so the work is a matrix product over dates. It runs as a blocked
product: tickers are split into blocks of about `block_size` at most, each ticker's
return vector (one value per trading date, so bounded by the calendar) is
sent to the block pairs it belongs to, and each block pair computes its
correlations with numpy matrix products and keeps only the best `k`
partners per ticker. A final top-k per ticker over those candidates is
exact, and no row per ticker pair is ever materialized.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import checkpoint_root

_CANDIDATE_SCHEMA = "ticker string, partner string, corr double, n_common long"


def _top_partners(left: pd.DataFrame, right: pd.DataFrame, k: int, min_common: int, n_dates: int, same: bool):
    def matrix(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((n_dates, len(side)))
        m = np.zeros((n_dates, len(side)))
        for j, (idx, vals) in enumerate(zip(side["idx"], side["rets"])):
            idx = np.asarray(idx, dtype=np.int64)
            v = np.asarray(vals, dtype=float)
            v = v - v.mean()  # centering keeps the sums well conditioned; Pearson ignores shifts
            x[idx, j] = v
            m[idx, j] = 1.0
        return x, m

    xa, ma = matrix(left)
    xb, mb = matrix(right)
    n = ma.T @ mb
    sa, sb = xa.T @ mb, ma.T @ xb
    saa, sbb = (xa * xa).T @ mb, ma.T @ (xb * xb)
    sab = xa.T @ xb
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        flat = (va <= 1e-12 * np.maximum(saa, 1e-300)) | (vb <= 1e-12 * np.maximum(sbb, 1e-300))
        corr = np.where((n >= min_common) & ~flat, cov / np.sqrt(va * vb), np.nan)
    names_a, names_b = left["ticker"].to_numpy(), right["ticker"].to_numpy()
    if same:
        np.fill_diagonal(corr, np.nan)
    rows = []

    def pick(c: np.ndarray, counts: np.ndarray, mine: np.ndarray, theirs: np.ndarray):
        for i, name in enumerate(mine):
            ok = ~np.isnan(c[i])
            if not ok.any():
                continue
            cand = pd.DataFrame({"partner": theirs[ok], "corr": c[i][ok], "n_common": counts[i][ok]})
            cand = cand.sort_values(["corr", "partner"], ascending=[False, True], kind="stable").head(k)
            cand.insert(0, "ticker", name)
            rows.append(cand)

    pick(corr, n, names_a, names_b)
    if not same:
        pick(corr.T, n.T, names_b, names_a)
    if not rows:
        return pd.DataFrame(
            {
                "ticker": pd.Series([], dtype=object),
                "partner": pd.Series([], dtype=object),
                "corr": pd.Series([], dtype="float64"),
                "n_common": pd.Series([], dtype="int64"),
            }
        )
    out = pd.concat(rows, ignore_index=True)
    out["n_common"] = out["n_common"].round().astype("int64")
    out["ticker"] = out["ticker"].astype(object)
    out["partner"] = out["partner"].astype(object)
    return out[["ticker", "partner", "corr", "n_common"]]


def _blocks(n_tickers: int, block_size: int, parallelism: int) -> int:
    """Blocks of at most about block_size tickers, and enough for their pairs to keep every task busy."""
    busy = ceil((sqrt(8 * parallelism + 1) - 1) / 2)  # b blocks make b(b+1)/2 pairs
    return max(1, min(n_tickers, max(busy, ceil(n_tickers / block_size))))


def return_correlation_pairs(
    returns: DataFrame, k: int = 5, min_common: int = 60, block_size: int = 512
) -> DataFrame:
    """For every ticker, the k partners whose daily returns correlate most with its own.

    returns: (ticker, time, ret); rows with null ret are ignored. Correlation
    is over common dates, defined with at least min_common of them and
    nonzero variance on both sides; ties rank by partner name.
    """
    spark = returns.sparkSession
    checkpoint_root(spark)
    r = returns.where(F.col("ret").isNotNull())
    # One row per ticker, computed once: the number of tickers sets the number of blocks.
    vectors = (
        r.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("time").alias("day"), "ret"))).alias("_v"))
        .select("ticker", F.col("_v.day").alias("days"), F.col("_v.ret").alias("rets"))
        .checkpoint()
    )
    n_blocks = _blocks(vectors.count(), block_size, spark.sparkContext.defaultParallelism)
    # Each ticker joins the block pairs (p, q), p <= q, that include its block.
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(n_blocks - 1)),
        lambda o: F.struct(F.least(o, F.col("block")).alias("p"), F.greatest(o, F.col("block")).alias("q")),
    )
    spread = (
        vectors.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)).cast("int"))
        .select("*", F.explode(pairs).alias("_pq"))
        .select("ticker", "block", "days", "rets", "_pq.*")
        .repartition(n_blocks * (n_blocks + 1) // 2, "p", "q")  # explicit, as AQE would put small blocks in one task
    )

    def per_block_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        p, q = int(pdf["p"].iloc[0]), int(pdf["q"].iloc[0])
        dates, place = np.unique(np.concatenate(pdf["days"].to_list()), return_inverse=True)
        pdf["idx"] = np.split(place, np.cumsum([len(d) for d in pdf["days"]])[:-1])
        left = pdf[pdf["block"] == p].reset_index(drop=True)
        if p == q:
            return _top_partners(left, left, k, min_common, len(dates), True)
        right = pdf[pdf["block"] == q].reset_index(drop=True)
        return _top_partners(left, right, k, min_common, len(dates), False)

    candidates = spread.groupBy("p", "q").applyInPandas(per_block_pair, _CANDIDATE_SCHEMA)
    w = Window.partitionBy("ticker").orderBy(F.col("corr").desc(), F.col("partner"))
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("ticker", "rank", "partner", "corr", "n_common")
    )
