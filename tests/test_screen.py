import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickerflow.operators import screen
from tickerflow.sources.tables import TABLE_SCHEMAS


def _bars(spark, closes, ticker="AAA", start=dt.date(2024, 1, 1)):
    rows = [
        (start + dt.timedelta(days=i), *([float(c)] * 4), 100.0, ticker, dt.date(2024, 6, 1))
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["daily_bars"])


def _corr(spark, closes, ticker="AAA"):
    out = screen.average_close_correlation(screen.screen_input(_bars(spark, closes, ticker)))
    return out.collect()[0]["correlation"]


def test_correlation_examples(spark):
    assert round(_corr(spark, [10, 14, 12, 11, 10]), 6) == 0.668096
    assert round(_corr(spark, [20, 16, 18, 19, 20]), 6) == 0.668096
    assert round(_corr(spark, [10, 13, 12, 11, 11]), 6) == 0.717013
    assert round(_corr(spark, list(range(100, 125))), 6) == 0.992073


def test_flat_and_single_bar_give_null(spark):
    assert _corr(spark, [5, 5, 5]) is None
    assert _corr(spark, [10]) is None


def test_band_keeps_only_in_band(spark):
    bars = (
        _bars(spark, [10, 14, 12, 11, 10], "IN")
        .unionByName(_bars(spark, [20, 16, 18, 19, 20], "MIRROR"))
        .unionByName(_bars(spark, [10, 13, 12, 11, 11], "ABOVE"))
        .unionByName(_bars(spark, [5, 5, 5], "FLAT"))
    )
    got = {r["ticker"] for r in screen.stable_stock_screen(bars).collect()}
    assert got == {"IN", "MIRROR"}


def test_empty_screen_has_schema(spark):
    out = screen.stable_stock_screen(_bars(spark, [5, 5, 5]))
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == ["ticker", "correlation_coefficient", "time"]
    assert out.schema["correlation_coefficient"].dataType.typeName() == "float"


def test_trend_examples(spark):
    def slope(closes):
        return screen.average_trend(screen.screen_input(_bars(spark, closes))).collect()[0]["slope"]

    assert round(slope([10, 14, 12, 11, 10]), 6) == 0.255
    assert round(slope([20, 16, 18, 19, 20]), 6) == -0.255
    assert round(slope(list(range(100, 125))), 6) == 0.561538


def test_moving_average_frame(spark):
    out = screen.moving_average(_bars(spark, list(range(100, 125))), 20).orderBy("time").collect()
    assert [r["ma"] for r in out][:2] == [100.0, 100.5]
    assert out[19]["ma"] == 109.5 and out[20]["ma"] == 110.5


def test_range_keeps_both_ends(spark):
    anchor = dt.date(2023, 9, 8)
    rows = [(anchor - dt.timedelta(days=d), 1.0, 1.0, 1.0, 1.0, 1.0, "A", anchor) for d in (0, 90, 91)]
    bars = spark.createDataFrame(rows, TABLE_SCHEMAS["daily_bars"])
    kept = sorted(r["time"] for r in screen.trailing_range(bars, 90).collect())
    assert kept == [anchor - dt.timedelta(days=90), anchor]


def test_result_ignores_partitioning(spark, sf_small):
    bars = spark.read.parquet(f"{sf_small}/daily_bars.parquet")
    a = sorted(screen.stable_stock_screen(bars).collect())
    b = sorted(screen.stable_stock_screen(bars.repartition(7, F.rand(1))).collect())
    assert a == b


def test_flat_fractional_prices_have_no_trend(spark):
    for price in (23.1, 0.1, 17.3):
        bars = _bars(spark, [price] * 40)
        trend = screen.average_trend(screen.moving_average(bars, 20, out="ma20")).first()
        assert trend["slope"] == 0 and trend["r2"] == 1
