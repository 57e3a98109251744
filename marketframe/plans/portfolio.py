"""Would it have paid to hold a ticker, and which mix of tickers paid best for its risk."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.features import TRADING_DAYS
from marketframe.plans.ingest import clean_bars
from marketframe.plans.reports import SELECTION_PREFIX
from marketframe.sources import landing


def against_index(bars: DataFrame, index_ticker: str, since: str) -> DataFrame:
    """Growth, volatility and drawdown of every ticker and of the index on the ticker's days.

    Only days on which both have a positive close count.
    """
    closes = bars.where((F.col("close") > 0) & (F.col("date") >= F.to_date(F.lit(since))))
    index = closes.where(F.col("ticker") == index_ticker).select("date", F.col("close").alias("index_close"))
    days = closes.where(F.col("ticker") != index_ticker).select("ticker", "date", "close").join(index, "date")
    by_date = Window.partitionBy("ticker").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    moves = {}
    for c in ("close", "index_close"):
        moves[f"{c}_return"] = F.col(c) / F.lag(c).over(by_date) - 1
        moves[f"{c}_fall"] = F.lit(100.0) * (F.col(c) / F.max(c).over(so_far) - 1)

    def measures(c: str, prefix: str) -> list[Column]:
        return [
            (F.max_by(c, "date") / F.min_by(c, "date")).alias(f"{prefix}growth"),
            (F.stddev_samp(f"{c}_return") * F.lit(math.sqrt(TRADING_DAYS))).alias(f"{prefix}volatility"),
            F.min(f"{c}_fall").alias(f"{prefix}max_drawdown"),
        ]

    return (
        days.withColumns(moves)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
            *measures("close", ""), *measures("index_close", "index_"),
        )
        .where(F.col("n_days") >= 2)
    )


def compare_with_index(spark: SparkSession, data_dir: str, index_ticker: str = "^QMX",
                       since: str = "2015-01-01") -> DataFrame:
    """Every ticker against the index over the days that both traded."""
    return against_index(clean_bars(spark, data_dir), index_ticker, since)


def best_weights(returns: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that give the highest mean return per deviation, summing to 1.

    ``returns`` has one row per week and one column per ticker.  The best mix points the
    same way as the least-squares fit of a constant gain of 1 by non-negative holdings,
    which is solved by moving tickers in and out of the set that is held.  All zeros where
    no ticker gains on average.
    """
    weeks, n = returns.shape
    held, x = np.zeros(n, bool), np.zeros(n)
    tolerance = 1e-10 * max(1.0, np.abs(returns).sum())
    for _ in range(10 * n + 10):
        pull = returns.T @ (np.ones(weeks) - returns @ x)
        pull[held] = -np.inf
        if held.all() or pull.max() <= tolerance:
            break
        held[pull.argmax()] = True
        while True:
            fit = np.zeros(n)
            fit[held] = np.linalg.lstsq(returns[:, held], np.ones(weeks), rcond=None)[0]
            sinking = held & (fit <= 0)
            if not sinking.any():
                break
            step = (x[sinking] / np.maximum(x[sinking] - fit[sinking], 1e-300)).min()
            x = x + step * (fit - x)
            held &= ~(sinking & (x <= 1e-14 * max(1.0, x.max())))
            x[~held] = 0.0
        x = fit
    return x / x.sum() if x.sum() > 0 else x


def weekly_returns(bars: DataFrame, weeks: int) -> DataFrame:
    """``ticker, returns``: the last ``weeks`` weekly returns of tickers that traded in every week."""
    latest = bars.agg(F.max("date")).collect()[0][0]
    if latest is None:
        return bars.select("ticker", F.array().cast("array<double>").alias("returns"))
    end = latest - dt.timedelta(days=(latest.weekday() + 1) % 7)  # the last Sunday on or before it
    start = end - dt.timedelta(days=7 * (weeks + 1) - 1)
    week = F.floor(F.datediff("date", F.lit(start)) / 7)
    closes = (
        bars.where((F.col("close") > 0) & F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("ticker", week.alias("week"))
        .agg(F.max_by("close", "date").alias("close"))
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("week", "close"))).getField("close").alias("closes"))
        .where((F.size("closes") == weeks + 1) & (F.array_min("closes") < F.array_max("closes")))
    )
    later, earlier = F.slice("closes", 2, weeks), F.slice("closes", 1, weeks)
    return closes.select("ticker", F.zip_with(later, earlier, lambda b, a: b / a - 1).alias("returns"))


PORTFOLIO = "list_name string, ticker string, mean_return double, deviation double, weight double, amount double"


def optimal_portfolio(spark: SparkSession, data_dir: str, budget: float = 25000.0, weeks: int = 104) -> DataFrame:
    """Split a budget over the tickers of each selection list for the best return per risk.

    One task solves one list; it holds ``weeks`` numbers per ticker that the list names.
    """
    lists = landing.watchlists(spark, data_dir).where(F.col("list_name").startswith(SELECTION_PREFIX))
    wanted = lists.select("list_name", "ticker").distinct()

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        returns = np.stack(rows["returns"].to_list(), axis=1)
        weight = best_weights(returns)
        out = rows[["list_name", "ticker"]].assign(
            mean_return=returns.mean(axis=0), deviation=returns.std(axis=0, ddof=1), weight=weight,
            amount=budget * weight,
        )
        return out if weight.any() else out.iloc[:0]

    returns = weekly_returns(clean_bars(spark, data_dir), weeks)
    return wanted.join(returns, "ticker").groupBy("list_name").applyInPandas(split, PORTFOLIO)
