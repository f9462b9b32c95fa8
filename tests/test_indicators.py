import datetime as dt
import math

import numpy as np
import pytest

from tickerflow.operators import indicators
from tickerflow.operators.bars import closes
from tickerflow.sources.tables import read_table

CLOSES = [10.0, 12.0, 11.0, 9.0, 13.0]


def _frame(spark, values, ticker="AAA"):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [(ticker, start + dt.timedelta(days=i), v) for i, v in enumerate(values)], "ticker string, time date, close double"
    )


def test_ema_example():
    assert list(indicators.ema(np.array(CLOSES), 3)) == [10, 11, 11, 10, 11.5]


def test_macd_example(spark):
    rows = indicators.macd(_frame(spark, CLOSES), 2, 3, 2).orderBy("time").collect()
    assert [round(r["macd_line"], 6) for r in rows] == [0, 0.333333, 0.111111, -0.296296, 0.401235]
    assert [round(r["macd_hist"], 6) for r in rows] == [0, 0.111111, -0.037037, -0.148148, 0.183128]
    assert [r["label"] for r in rows] == [None, None, None, "Sell", "Buy"]


def test_rsi_example(spark):
    rows = indicators.rsi(_frame(spark, CLOSES), 2).orderBy("time").collect()
    got = [None if r["rsi"] is None or math.isnan(r["rsi"]) else round(r["rsi"], 6) for r in rows]
    assert got == [None, None, 66.666667, 28.571429, 78.26087]


def test_rsi_flat_is_null(spark):
    rows = indicators.rsi(_frame(spark, [5.0] * 6), 2).collect()
    assert all(r["rsi"] is None or math.isnan(r["rsi"]) for r in rows)


def _rsi_loop(c, n):
    out = [None] * len(c)
    if len(c) <= n:
        return out
    d = [c[i] - c[i - 1] for i in range(1, len(c))]
    g = sum(max(x, 0) for x in d[:n]) / n
    lo = sum(max(-x, 0) for x in d[:n]) / n
    out[n] = 100 * g / (g + lo) if g + lo > 0 else None
    for i in range(n + 1, len(c)):
        x = d[i - 1]
        g = (g * (n - 1) + max(x, 0)) / n
        lo = (lo * (n - 1) + max(-x, 0)) / n
        out[i] = 100 * g / (g + lo) if g + lo > 0 else None
    return out


def _ema_loop(x, n):
    a, e, out = 2 / (n + 1), None, []
    for v in x:
        e = v if e is None else a * v + (1 - a) * e
        out.append(e)
    return out


def test_indicators_match_loops_on_stored_bars(spark, sf_small):
    bars = closes(read_table(spark, sf_small, "daily_bars"))
    got = indicators.indicator_series(bars.select("ticker", "time", "close")).collect()
    by_ticker = {}
    for r in got:
        by_ticker.setdefault(r["ticker"], []).append(r)
    for rows in by_ticker.values():
        rows.sort(key=lambda r: r["time"])
        c = [r["close"] for r in rows]
        rsi = _rsi_loop(c, 14)
        line = [a - b for a, b in zip(_ema_loop(c, 12), _ema_loop(c, 26))]
        sig = _ema_loop(line, 9)
        for i, r in enumerate(rows):
            if rsi[i] is None:
                assert r["rsi"] is None or math.isnan(r["rsi"])
            else:
                assert r["rsi"] == pytest.approx(rsi[i], rel=1e-9)
            assert r["macd_hist"] == pytest.approx(line[i] - sig[i], rel=1e-9, abs=1e-9)
            expect = None if i < 33 else ("Buy" if line[i] - sig[i] > 0 else "Sell" if line[i] - sig[i] < 0 else "Neutral")
            assert r["label"] == expect


def test_board_averages_null_until_full(spark):
    rows = indicators.board_averages(_frame(spark, [float(v) for v in range(1, 61)])).orderBy("time").collect()
    assert rows[18]["ma20"] is None and rows[19]["ma20"] == pytest.approx(10.5)
    assert rows[48]["ma50"] is None and rows[49]["ma50"] == pytest.approx(25.5)
    assert all(r["ma100"] is None for r in rows)


def test_indicator_board_is_latest_bar(spark, sf_small):
    bars = closes(read_table(spark, sf_small, "daily_bars"))
    board = {r["ticker"]: r for r in indicators.indicator_board(bars).collect()}
    latest = {r["ticker"]: r["m"] for r in bars.groupBy("ticker").agg({"time": "max"}).withColumnRenamed("max(time)", "m").collect()}
    assert {t: r["time"] for t, r in board.items()} == latest


def test_hourly_board_and_tick_alerts_match_loops(spark, sf_small):
    from tickerflow.plans import daily_jobs, screen_jobs

    hourly = screen_jobs.hourly_bars_from_ticks(spark, sf_small).collect()
    series = {}
    for r in hourly:
        series.setdefault(r["ticker"], []).append((r["bar_start"], r["close"]))
    expect = {}
    for ticker, rows in series.items():
        rows.sort()
        c = [x for _, x in rows]
        line = [a - b for a, b in zip(_ema_loop(c, 12), _ema_loop(c, 26))]
        sig = _ema_loop(line, 9)
        for i, (ts, close) in enumerate(rows):
            h = line[i] - sig[i]
            expect[(ticker, ts)] = (close, h, None if i < 33 else ("Buy" if h > 0 else "Sell" if h < 0 else "Neutral"))
    board = daily_jobs.hourly_board_from_ticks(spark, sf_small).collect()
    assert len(board) == len(expect)
    for r in board:
        close, h, label = expect[(r["ticker"], r["snapshot_ts"])]
        assert r["price"] == close and r["macd_signal"] == label
        assert r["macd_hist"] == pytest.approx(h, rel=1e-9, abs=1e-9)
    watch = ["TLN", "KVB", "DMR", "QAC", "HXQ", "BZS"]
    firsts = {}
    for (ticker, ts), (close, _, label) in sorted(expect.items(), key=lambda kv: (kv[0][1], watch.index(kv[0][0]) if kv[0][0] in watch else 99)):
        if ticker in watch and label == "Buy" and ts not in firsts:
            firsts[ts] = (ticker, close)
    alerts = {r["snapshot_ts"]: (r["ticker"], r["price"]) for r in daily_jobs.tick_hourly_buy_alerts(spark, sf_small).collect()}
    assert alerts == firsts


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_rsi_extremes_match_loop_on_latest_bars(spark, tables, request):
    from tickerflow.plans import daily_jobs

    root = request.getfixturevalue(tables)
    bars = closes(read_table(spark, root, "daily_bars")).select("ticker", "time", "close").collect()
    by_ticker = {}
    for r in bars:
        by_ticker.setdefault(r["ticker"], []).append(r)
    expect = {}
    for ticker, rows in by_ticker.items():
        rows.sort(key=lambda r: r["time"])
        last = _rsi_loop([r["close"] for r in rows], 14)[-1]
        if last is not None and (last >= 70 or last <= 30):
            expect[ticker] = (rows[-1]["time"], "overbought" if last >= 70 else "oversold", last)
    got = {r["ticker"]: (r["time"], r["zone"], r["rsi"]) for r in daily_jobs.rsi_extremes(spark, root).collect()}
    assert set(got) == set(expect)
    for t, (time, zone, value) in expect.items():
        assert got[t][:2] == (time, zone) and math.isclose(got[t][2], value, rel_tol=1e-9)


def test_rsi_extremes_zones(spark):
    rising = _frame(spark, [float(v) for v in range(1, 20)], "UP")
    falling = _frame(spark, [float(v) for v in range(40, 21, -1)], "DOWN")
    mixed = _frame(spark, [10.0, 11.0] * 10, "FLAT")
    got = {r["ticker"]: r["zone"] for r in indicators.rsi_extremes(rising.union(falling).union(mixed)).collect()}
    assert got == {"UP": "overbought", "DOWN": "oversold"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_board_differences_use_the_last_bar_before_the_day(spark, data_dir, folder):
    board = read_table(spark, f"{data_dir}/{folder}", "board_rows")
    bars = closes(read_table(spark, f"{data_dir}/{folder}", "daily_bars")).select("ticker", "time", "close")
    names = ["rsi", "macd_hist", "ma20", "ma50", "ma100"]
    known = {}
    for r in indicators.indicator_series(indicators.board_averages(bars)).collect():
        known.setdefault(r.ticker, []).append(r)
    want = {}
    for r in board.collect():
        day = r.snapshot_ts.astimezone(dt.timezone(dt.timedelta(hours=7))).date()
        bar = max((b for b in known.get(r.ticker, []) if b.time < day), key=lambda b: b.time, default=None)
        both = [(bar[n], r[n]) if bar else (None, None) for n in names]
        want[r.snapshot_ts, r.board_pos] = [r.ticker, bar and bar.time, *(None if None in pair else pair[0] - pair[1] for pair in both)]
    got = indicators.board_differences(board, bars).collect()
    assert len(got) == len(want)
    for r in got:
        expected = want[r.snapshot_ts, r.board_pos]
        assert list(r[2:4]) == expected[:2]
        for value, exact in zip(r[4:], expected[2:]):
            assert (value is None) == (exact is None) and (value is None or value == pytest.approx(exact, abs=6e-5))
