"""String helpers: ticker normalization, watchlist parsing and alert text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default watchlist of the hourly alert, in board order.
DEFAULT_WATCHLIST = "TLN,KVB,DMR,QAC,HXQ,BZS"


def normalize_ticker(c: Column | str) -> Column:
    """Ticker as a subscriber typed it, trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def explode_watchlists(lists: DataFrame, text_col: str = "tickers") -> DataFrame:
    """Split each row's comma-separated tickers into clean rows with a 1-based position.

    Items are trimmed and upper-cased, empty items dropped and only the first
    occurrence of a ticker kept; the position counts kept items only. Each
    list is parsed inside its own row with array functions, so no shuffle.
    """
    items = F.filter(
        F.transform(F.split(F.col(text_col), ","), lambda x: F.upper(F.trim(x))),
        lambda x: x != F.lit(""),
    )
    kept = F.array_distinct(items)  # keeps the first occurrence, in order
    return lists.select("*", F.posexplode(kept).alias("_pos", "ticker")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def price_text(price: Column | str) -> Column:
    """A price with one decimal (44000.0), or ``nan`` when it is missing."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p.isNull() | F.isnan(p), F.lit("nan")).otherwise(F.format_string("%.1f", p))


def alert_text(ticker: Column | str, price: Column | str, label: Column | str) -> Column:
    """The alert sentence sent to chats for a Buy label."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    s = F.col(label) if isinstance(label, str) else label
    return F.format_string("`The '%s' is good to buy at price %s - MACD signal: %s`", t, price_text(price), s)
