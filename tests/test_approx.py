"""Approximate aggregates and the screen preview against exact answers computed with pandas and SQL."""

import math

import pandas as pd
import pytest
from tickerflow.plans import alert_jobs, market_jobs


@pytest.fixture(params=["sf_small", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_approx_subscriber_counts_within_error(spark, root):
    subs = pd.read_parquet(f"{root}/subscriptions.parquet")
    subs["ticker"] = subs["ticker"].str.strip().str.upper()
    created = pd.to_datetime(subs["created_at"], utc=True)
    subs["month"] = created.dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    exact = subs.groupby(["ticker", "month"])["subscriber_id"].nunique().to_dict()
    got = {(r["ticker"], r["month"]): r["approx_subscribers"] for r in alert_jobs.approx_subscriber_counts(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def _within_rank(sizes: list[float], value: float, q: float) -> bool:
    """The value occurs in the sorted sizes at a 1-based rank within 1% of n (at least 1) of ceil(q*n)."""
    n = len(sizes)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_trade_size_quantiles_within_rank_error(spark, root):
    ticks = pd.read_parquet(f"{root}/trade_ticks.parquet").drop_duplicates("trade_id")
    ticks = ticks[ticks["size"].notna()].copy()
    ts = pd.to_datetime(ticks["ts"], utc=True)
    ticks["day"] = (ts + pd.Timedelta(hours=7)).dt.date
    groups = {k: sorted(g["size"].tolist()) for k, g in ticks.groupby(["ticker", "day"])}
    got = {(r["ticker"], r["day"]): r for r in market_jobs.approx_trade_size_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, sizes in groups.items():
        row = got[key]
        assert row["n"] == len(sizes)
        assert _within_rank(sizes, row["p50"], 0.5), (key, row)
        assert _within_rank(sizes, row["p95"], 0.95), (key, row)
