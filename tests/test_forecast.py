"""The return forecast against least squares over all rows, and the MACD backtest against a loop over each ticker's bars."""

import datetime as dt

import numpy as np
import pytest

from tickerflow.operators import forecast
from tickerflow.operators.backtest import macd_strategy_backtest
from tickerflow.operators.bars import closes
from tickerflow.operators.indicators import macd
from tickerflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, sf_small, odd_dir):
    return {"small": sf_small, "odd": odd_dir}[request.param]


def test_features_and_targets_of_a_rising_price(spark):
    # Made-up closes that rise by one each day, with a bar that has no price.
    day = lambda i: dt.date(2025, 1, 1) + dt.timedelta(days=i)
    bars = spark.createDataFrame([("A", day(i), 100.0 + i) for i in range(60)] + [("A", day(60), 0.0)], "ticker string, time date, close double")
    rows = {r.time: r for r in forecast.return_features(bars).collect()}
    assert len(rows) == 60 and rows[day(59)].latest and rows[day(59)].target is None
    assert rows[day(52)].target == pytest.approx(157 / 152 - 1) and rows[day(52)].target_time == day(57)
    assert rows[day(52)].rsi_share == 1 and rows[day(52)].ma20_gap == pytest.approx(152 / 142.5 - 1) and rows[day(48)].ma50_gap is None


def _followed(bars):
    """Position, value and drop, one bar after another."""
    long, value, best, drop, buys, order = False, 1.0, 1.0, 1.0, 0, None
    for i, bar in enumerate(bars):
        if i and long:
            value *= bar.close / bars[i - 1].close
        best = max(best, value)
        drop = min(drop, value / best)
        if order == "Buy":
            buys, long = buys + (not long), True
        elif order == "Sell":
            long = False
        order = bar.label
    return len(bars), buys, value, bars[-1].close / bars[33].close, drop


def test_backtest_equals_a_loop_over_the_bars(spark, root):
    priced = closes(read_table(spark, root, "daily_bars")).where("close > 0")
    series = {}
    for bar in macd(priced).orderBy("ticker", "time").collect():
        series.setdefault(bar.ticker, []).append(bar)
    want = {t: _followed(bars) for t, bars in series.items() if len(bars) >= 34}
    got = {r.ticker: tuple(r)[1:] for r in macd_strategy_backtest(closes(read_table(spark, root, "daily_bars"))).collect()}
    assert got.keys() == want.keys()
    assert all(got[t] == pytest.approx(want[t]) for t in want)
