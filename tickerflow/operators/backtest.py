"""Backtest of the MACD alerts: what a reader would have earned by following them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.indicators import macd_values


def followed(close: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each close was held, and the running value of 1 put in at the start.

    A label takes effect at the next close: Buy buys, Sell sells, anything else changes nothing.
    """
    orders = pd.Series(np.where(label == "Buy", 1.0, np.where(label == "Sell", 0.0, np.nan)))
    held = orders.ffill().shift(1).fillna(0).to_numpy() == 1
    growth = np.ones(len(close))
    growth[1:] = np.where(held[:-1], close[1:] / close[:-1], 1.0)
    return held, growth.cumprod()


def macd_strategy_backtest(closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Per ticker: what its Buy and Sell labels earned, beside holding it from the first label on.

    The position depends on all labels before, so each ticker's bars are read in one pass. The calendar bounds
    them. Bars without a positive close are left out, and so are tickers that never get a label.
    """
    first = slow + signal - 2

    def run(bars: pd.DataFrame) -> pd.DataFrame:
        close = bars.sort_values("time")["close"].to_numpy(float)
        if len(close) <= first:
            return pd.DataFrame()
        held, value = followed(close, macd_values(close, fast, slow, signal)[3])
        return pd.DataFrame({
            "ticker": [bars["ticker"].iloc[0]], "n_bars": [len(close)], "n_buys": [int((np.diff(held.astype(int)) == 1).sum())],
            "strategy_growth": [value[-1]], "hold_growth": [close[-1] / close[first]], "worst_drop": [(value / np.maximum.accumulate(value)).min()],
        })

    priced = closes.where(F.col("close") > 0).select("ticker", "time", "close")
    return priced.groupBy("ticker").applyInPandas(run, "ticker string, n_bars long, n_buys long, strategy_growth double, hold_growth double, worst_drop double")
