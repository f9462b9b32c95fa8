"""Daily bars for each ticker of a universe, fetched from an outside market-data service or taken from stored fetches.

The service call is the caller's `fetch(ticker, start, end) -> pandas.DataFrame`
(columns time, open, high, low, close, volume). Tickers are spread over
tasks, so calls run in parallel; one failing ticker becomes an error row and
the others carry on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.bars import latest_fetch_bars
from tickerflow.sources.tables import BAR_COLUMNS

FETCHED_SCHEMA = (
    "time date, open double, high double, low double, close double, volume double, ticker string, error string"
)
_VALUES = ["open", "high", "low", "close", "volume"]

Fetch = Callable[[str, dt.date, dt.date], pd.DataFrame]


def _fetch_partition(fetch: Fetch, start: dt.date, end: dt.date):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for ticker in pdf["ticker"]:
                try:
                    got = pd.DataFrame(fetch(ticker, start, end))
                    rows = pd.DataFrame({"time": pd.to_datetime(got["time"]).dt.date})
                    for c in _VALUES:
                        rows[c] = pd.to_numeric(got[c], errors="coerce").astype("float64")
                    rows["ticker"] = ticker
                    rows["error"] = None
                except Exception as exc:  # one ticker's failure must not stop the others
                    rows = pd.DataFrame({"time": [None], **{c: [None] for c in _VALUES}, "ticker": [ticker]})
                    rows["error"] = f"{type(exc).__name__}: {exc}"
                yield rows[[*BAR_COLUMNS, "error"]]

    return run


def fetch_by_ticker(
    universe: DataFrame, fetch: Fetch, start: dt.date, end: dt.date, partitions: int | None = None
) -> DataFrame:
    """Bars from the service for every ticker of the universe, plus one error row per failed ticker.

    The tickers are spread over `partitions` tasks (default: the cluster's
    parallelism). The count is explicit because the ticker list is small:
    left to AQE, it would coalesce into one task and call the service for
    every ticker in turn.
    """
    n = partitions or universe.sparkSession.sparkContext.defaultParallelism
    tickers = universe.select("ticker").distinct().repartition(n, "ticker")
    return tickers.mapInPandas(_fetch_partition(fetch, start, end), FETCHED_SCHEMA)


def stored_by_ticker(universe: DataFrame, daily_bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """What a fetch would return, from the bars that earlier fetches stored: the newest bar of each ticker and day.

    A ticker without bars in the range has one error row, as if its fetch had failed.
    """
    bars = latest_fetch_bars(daily_bars.where(F.col("time").between(F.lit(start), F.lit(end)))).select(*BAR_COLUMNS)
    found = universe.select("ticker").distinct().join(bars, "ticker", "left")
    error = F.when(F.col("time").isNull(), F.concat(F.lit("no bars stored for "), "ticker"))
    return found.select(*BAR_COLUMNS, error.alias("error"))


def split_fetched(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize a fetch once (checkpoint: the service is called once per ticker), then split it."""
    done = fetched.checkpoint()
    bars = done.where(F.col("error").isNull()).select(*BAR_COLUMNS)
    errors = done.where(F.col("error").isNotNull()).select("ticker", "error")
    return bars, errors
