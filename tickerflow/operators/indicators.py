"""Technical indicators: board moving averages, Wilder RSI and Appel MACD.

Moving averages are window aggregates. RSI and MACD are recursive (each
value depends on the previous one), which no window frame expresses, so they
run per ticker with ``applyInPandas`` over that ticker's bars in time order.
A ticker's daily or hourly bars are bounded by the calendar, never by the
trade count, so a group always fits in one task's memory; run these on bars,
never on raw trades.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.timecols import exchange_day
from tickerflow.operators.screen import moving_average

BOARD_WINDOWS = (20, 50, 100)


def board_averages(closes: DataFrame, order_col: str = "time") -> DataFrame:
    """MA20, MA50 and MA100 of the close, each null until its frame is full.

    The three frames share one partitioning and one sort, so Spark runs them
    in a single Window operator.
    """
    w = Window.partitionBy("ticker").orderBy(order_col)
    n_bars = F.row_number().over(w)
    out = closes
    for n in BOARD_WINDOWS:
        out = out.withColumn(f"ma{n}", F.when(n_bars >= n, F.avg("close").over(w.rowsBetween(1 - n, 0))))
    return out


def ema(x: np.ndarray, n: int) -> np.ndarray:
    """EMA seeded with the first value: e1 = x1, e = a*x + (1-a)*e_prev, a = 2/(n+1)."""
    return pd.Series(x).ewm(span=n, adjust=False).mean().to_numpy()


def wilder_rsi(close: np.ndarray, n: int) -> np.ndarray:
    """Wilder's RSI: seed with the mean gain and loss of the first n changes, then smooth by 1/n."""
    out = np.full(len(close), np.nan)
    if len(close) <= n:
        return out
    d = np.diff(close)
    gain, loss = np.clip(d, 0, None), np.clip(-d, 0, None)
    # Seeded series: the mean of the first n changes, then each later change.
    g = pd.Series(np.concatenate([[gain[:n].mean()], gain[n:]])).ewm(alpha=1 / n, adjust=False).mean().to_numpy()
    l_ = pd.Series(np.concatenate([[loss[:n].mean()], loss[n:]])).ewm(alpha=1 / n, adjust=False).mean().to_numpy()
    total = g + l_
    with np.errstate(invalid="ignore", divide="ignore"):
        out[n:] = np.where(total > 0, 100.0 * g / total, np.nan)
    return out


def macd_values(close: np.ndarray, fast: int, slow: int, signal: int):
    line = ema(close, fast) - ema(close, slow)
    sig = ema(line, signal)
    hist = line - sig
    label = np.where(hist > 0, "Buy", np.where(hist < 0, "Sell", "Neutral")).astype(object)
    label[: max(0, slow + signal - 2)] = None
    return line, sig, hist, label


def _series_function(order_col: str, rsi_n: int, fast: int, slow: int, signal: int, last_only: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, kind="stable").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype=float)
        pdf["rsi"] = wilder_rsi(close, rsi_n)
        line, sig, hist, label = macd_values(close, fast, slow, signal)
        pdf["macd_line"], pdf["signal_line"], pdf["macd_hist"], pdf["label"] = line, sig, hist, label
        return pdf.tail(1) if last_only else pdf

    return run


def indicator_series(
    closes: DataFrame,
    order_col: str = "time",
    rsi_n: int = 14,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    last_only: bool = False,
) -> DataFrame:
    """RSI and MACD for every bar (or only each ticker's latest bar), one pandas pass per ticker.

    Input columns are passed through; the bars must be unique per
    (ticker, order_col) and have a non-null close.
    """
    fields = list(closes.schema.fields)
    extra = "rsi double, macd_line double, signal_line double, macd_hist double, label string"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", " + extra
    fn = _series_function(order_col, rsi_n, fast, slow, signal, last_only)
    return closes.groupBy("ticker").applyInPandas(fn, schema)


def rsi(closes: DataFrame, n: int = 14) -> DataFrame:
    out = indicator_series(closes.select("ticker", "time", "close"), rsi_n=n)
    return out.select("ticker", "time", "close", "rsi")


def macd(closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    out = indicator_series(closes.select("ticker", "time", "close"), fast=fast, slow=slow, signal=signal)
    return out.select("ticker", "time", "close", "macd_line", "signal_line", "macd_hist", "label")


def indicator_board(closes: DataFrame) -> DataFrame:
    """The indicator board per ticker from its latest bar: price, RSI, MACD and the averages.

    The averages come from Spark windows partitioned by ticker; the grouped
    pandas pass reuses that partitioning, so the plan shuffles once.
    """
    averaged = board_averages(closes.select("ticker", "time", "close"))
    last = indicator_series(averaged, last_only=True)
    return last.select(
        "ticker", "time", F.col("close").alias("price"), "rsi", "macd_hist",
        F.col("label").alias("macd_signal"), "ma20", "ma50", "ma100",
    )


def rsi_extremes(closes: DataFrame, n: int = 14, high: float = 70.0, low: float = 30.0) -> DataFrame:
    """Tickers whose RSI on their latest bar is overbought (>= high) or oversold (<= low).

    The RSI recursion runs over each ticker's whole history (one grouped
    pass that keeps only the last bar), so the value is the board's.
    """
    last = indicator_series(closes.select("ticker", "time", "close"), rsi_n=n, last_only=True)
    rsi_value = F.col("rsi")
    zone = F.when(rsi_value >= high, "overbought").when(rsi_value <= low, "oversold")
    return last.select("ticker", "time", "close", "rsi", zone.alias("zone")).where(F.col("zone").isNotNull())


def board_differences(board: DataFrame, closes: DataFrame) -> DataFrame:
    """How far each board row's stored indicators lie from those rebuilt from bars: rebuilt minus stored value.

    The rebuilt values are those of the ticker's last bar before the snapshot's exchange day. A board row without
    such a bar stays, with nulls. Bars and board rows meet in one window per ticker, so there is no range join.
    """
    names = ["rsi", "macd_hist", *(f"ma{n}" for n in BOARD_WINDOWS)]
    series = indicator_series(board_averages(closes.select("ticker", "time", "close")))
    bars = series.select("ticker", F.col("time").alias("day"), F.lit(1).alias("is_bar"), F.struct("time", *names).alias("bar"))
    rows = board.select("snapshot_ts", "board_pos", "ticker", *names).distinct()
    rows = rows.withColumns({"day": exchange_day("snapshot_ts"), "is_bar": F.lit(0)})
    # On the same day the board rows come first, so they don't see that day's bar.
    so_far = Window.partitionBy("ticker").orderBy("day", "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    both = rows.unionByName(bars, allowMissingColumns=True).withColumn("bar", F.last("bar", ignorenulls=True).over(so_far))
    differences = [F.round(F.col(f"bar.{name}") - F.col(name), 4).alias(f"{name}_diff") for name in names]
    return both.where("is_bar = 0").select("snapshot_ts", "board_pos", "ticker", F.col("bar.time").alias("bar_time"), *differences)


def hourly_macd_board(hourly_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD label per ticker and hour over hourly closes: the hourly indicator board."""
    series = indicator_series(
        hourly_bars.select("ticker", "bar_start", "close"), order_col="bar_start", fast=fast, slow=slow, signal=signal
    )
    return series.select(
        "ticker", F.col("bar_start").alias("snapshot_ts"), F.col("close").alias("price"), "macd_hist",
        F.col("label").alias("macd_signal"),
    )


__all__ = ["moving_average", "board_averages", "rsi", "macd", "indicator_board", "rsi_extremes", "board_differences", "hourly_macd_board"]
