"""Forecast of the next bars' return by one linear regression over all tickers.

The fit needs only the sums of products of the features, so it is one aggregate over all bars whose result is a
single row, however many bars there are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators.indicators import board_averages, indicator_series

FEATURES = ["rsi_share", "macd_share", "ma20_gap", "ma50_gap"]
MODEL_SCHEMA = "intercept double, weights array<double>, mean_return double, trained_until date, n_rows long"


@dataclass
class ReturnModel:
    """A fitted regression. mean_return is what a forecast without features would say."""

    intercept: float
    weights: list[float]
    mean_return: float
    trained_until: dt.date | None
    n_rows: int


def return_features(closes: DataFrame, ahead: int = 5) -> DataFrame:
    """Per bar: the features, the return to the close `ahead` bars later (`target`), that bar's time and whether the bar is the latest."""
    priced = closes.where(F.col("close") > 0).select("ticker", "time", "close")
    bars = indicator_series(board_averages(priced))
    later = Window.partitionBy("ticker").orderBy("time")
    return bars.select(
        "ticker", "time", (F.col("rsi") / 100).alias("rsi_share"), (F.col("macd_hist") / F.col("close")).alias("macd_share"),
        (F.col("close") / F.col("ma20") - 1).alias("ma20_gap"), (F.col("close") / F.col("ma50") - 1).alias("ma50_gap"),
        (F.lead("close", ahead).over(later) / F.col("close") - 1).alias("target"),
        F.lead("time", ahead).over(later).alias("target_time"), F.lead("time").over(later).isNull().alias("latest"),
    )


def _complete() -> Column:
    return F.greatest(*(F.col(c).isNull() for c in FEATURES)) == F.lit(False)


def fit_returns(rows: DataFrame, until: dt.date | None) -> ReturnModel:
    """Ordinary least squares with an intercept over the complete rows whose target is known by `until`."""
    known = rows.where(_complete() & (F.col("target_time") <= F.lit(until)))
    columns = [F.lit(1.0), *map(F.col, FEATURES), F.col("target")]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = known.agg(*(F.sum(columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in pairs)).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        moments[i, j] = moments[j, i] = value or 0.0
    scale = np.sqrt(np.diag(moments)[:-1])
    scale[scale == 0] = 1.0
    solved = np.linalg.lstsq(moments[:-1, :-1] / np.outer(scale, scale), moments[:-1, -1] / scale, rcond=None)[0] / scale
    n = int(moments[0, 0])
    return ReturnModel(float(solved[0]), solved[1:].tolist(), float(moments[0, -1] / n) if n else 0.0, until, n)


def forecast(model: ReturnModel) -> Column:
    total = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.weights):
        total = total + F.lit(weight) * F.col(name)
    return total


def forecast_errors(rows: DataFrame, model: ReturnModel) -> DataFrame:
    """Root mean squared error on the bars after the training period, of the model and of always saying its mean return."""
    later = rows.where(_complete() & F.col("target").isNotNull() & (F.col("time") > F.lit(model.trained_until)))
    error = lambda said: F.sqrt(F.avg((F.col("target") - said) ** 2))
    return later.agg(F.count("*").alias("n_bars"), error(forecast(model)).alias("model_error"), error(F.lit(model.mean_return)).alias("mean_error"))


def store_model(spark: SparkSession, model: ReturnModel, path: str) -> None:
    spark.createDataFrame([tuple(asdict(model).values())], MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ReturnModel:
    return ReturnModel(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())
