"""Extracts of the bar history: the rolling year for the listed universe and today's bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.bars import latest_fetch_bars
from tickerflow.sources.tables import BAR_COLUMNS


def listed_universe(listings: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickers listed on as_of: listed by then and not delisted by then."""
    listed = (F.col("listed_on") <= F.lit(as_of)) & (
        F.col("delisted_on").isNull() | (F.col("delisted_on") > F.lit(as_of))
    )
    return listings.where(listed).select("ticker", "listing_pos")


def first_n_tickers(listings: DataFrame, n: int = 100) -> DataFrame:
    """The first n listings by feed position (a top-n: the limit is the feature)."""
    return listings.select("ticker", "listing_pos").orderBy("listing_pos", "ticker").limit(n)


def history_extract(daily_bars: DataFrame, listings: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Bars of listed tickers in [as_of - days, as_of], each from its latest fetch not after as_of.

    The date and fetch filters reach the Parquet scan and run before the
    dedup aggregate; the universe is a semi join that AQE broadcasts when
    the listing is small.
    """
    lo = F.date_sub(F.lit(as_of), days)
    bars = daily_bars.where((F.col("fetched_on") <= F.lit(as_of)) & F.col("time").between(lo, F.lit(as_of)))
    latest = latest_fetch_bars(bars)
    return latest.join(listed_universe(listings, as_of).select("ticker"), "ticker", "left_semi").select(*BAR_COLUMNS)


def daily_extract(daily_bars: DataFrame, listings: DataFrame, as_of: dt.date, n: int = 100) -> DataFrame:
    """Today's bar (latest fetch) for the first n tickers of the listing.

    The n tickers are a bounded list (n rows), so they are broadcast.
    """
    first = F.broadcast(first_n_tickers(listings, n).select("ticker"))
    bars = latest_fetch_bars(daily_bars.where(F.col("time") == F.lit(as_of)))
    return bars.join(first, "ticker", "left_semi").select(*BAR_COLUMNS)
