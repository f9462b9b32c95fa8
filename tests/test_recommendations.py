"""Ticker suggestions over several groups and blocks, and corrections of typed tickers, against counting by hand."""

import datetime as dt
import random
from collections import Counter

import pytest

from tickerflow.operators import recommendations, subscribers
from tickerflow.sources.tables import TABLE_SCHEMAS


@pytest.mark.parametrize("batch, block, group", [(2_048, 1_024, 200_000), (7, 5, 40)])
def test_suggestions_equal_plain_counting(spark, monkeypatch, batch, block, group):
    for name, value in {"BATCH": batch, "BLOCK": block, "GROUP": group}.items():
        monkeypatch.setattr(recommendations, name, value)
    draw = random.Random(8)
    tickers = [f"T{i:02d}" for i in range(23)]
    lists = {s: {"T00", *draw.sample(tickers, draw.randint(0, 6))} for s in range(150)} | {900: {"ALONE"}, 901: set(tickers)}
    follows = spark.createDataFrame([(s, t) for s, found in lists.items() for t in found], "subscriber_id long, ticker string")
    got = {(r.subscriber_id, r.rank): (r.ticker, r.score) for r in recommendations.ticker_recommendations(follows).collect()}
    common = Counter((a, b) for found in lists.values() for a in found for b in found if a != b)
    want = {}
    for s, found in lists.items():
        scores = {b: sum(common[a, b] for a in found) for b in tickers if b not in found}
        for rank, ticker in enumerate(sorted((t for t in scores if scores[t]), key=lambda t: (-scores[t], t))[:5], 1):
            want[s, rank] = ticker, scores[ticker]
    assert got == want


def test_typed_tickers_are_corrected_by_one_character(spark):
    table = lambda name, rows: spark.createDataFrame([tuple(row.get(f) for f in TABLE_SCHEMAS[name].names) for row in rows], TABLE_SCHEMAS[name])
    tickers = {"ABC": None, "ABD": None, "BCA": None, "AB": None, "OLD": dt.date(2025, 1, 1), "CVWX2501": None}
    listings = table("listings", [{"ticker": t, "delisted_on": gone} for t, gone in tickers.items()])
    people = table("subscribers", [{"subscriber_id": i, "chat_id": 10 * i, "status": "blocked" if i == 9 else "active"} for i in range(1, 10)])
    typed = [(1, "abd"), (2, "ABD"), (3, "ABC"), (4, " abx "), (4, "ABX"), (5, "A"), (6, "OLE"), (6, "old"), (7, "CVWX251"), (8, "ABCD"), (8, ""), (9, "ABX"), (1, "XYZ")]
    follows = table("subscriptions", [{"subscriber_id": i, "ticker": t} for i, t in typed])
    got = sorted(tuple(r) for r in subscribers.mistyped_tickers(follows, people, listings).collect())
    assert got == [(1, "XYZ", 10, None), (4, "ABX", 40, "ABD"), (5, "A", 50, "AB"), (6, "OLE", 60, None), (7, "CVWX251", 70, "CVWX2501"), (8, "", 80, None), (8, "ABCD", 80, "ABD")]
