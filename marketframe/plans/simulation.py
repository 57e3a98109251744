"""An account that trades the daily picks of saved models with limited cash."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.ml.models import MODEL_NAMES
from marketframe.operators.features import FUTURE_ROWS
from marketframe.operators.indicators import by_ticker
from marketframe.operators.trades import STAKE
from marketframe.plans.history import repaired_prices
from marketframe.plans.models import scores_by_model
from marketframe.session import warehouse_for

CASH, SALE_COST, PICKS = 3000.0, 0.2, 3
ACCOUNT = "model_name string, date date, n_bought int, n_sold int, n_open int, cash double, value double"


def account(scored: DataFrame, closes: DataFrame, cash: float = CASH, stake: float = STAKE, cost: float = SALE_COST,
            picks: int = PICKS, held: int = FUTURE_ROWS, threshold: float = 0.5) -> DataFrame:
    """How ``cash`` grows if each model's best picks are bought every day: one row per model and date.

    ``scored`` has ``model_name, date, ticker, probability``; its rows without a close in ``closes``
    (``date, ticker, close``) are left out.  A day first sells what is due, then buys its best
    ``picks`` rows from ``threshold`` on, each for ``stake`` while cash lasts.  A position is due
    at its ticker's ``held``-th later close; one that never gets there stays open and counts with
    its latest close.  Equal probabilities go by ticker.

    Cash runs through the days, so one task follows a model.  It gets only the picks, at most
    ``picks`` a day with ``held + 1`` closes each, however many tickers there are.
    """
    numbered = closes.where("close is not null").select("date", "ticker", "close", F.row_number().over(by_ticker()).alias("place"))
    best = Window.partitionBy("model_name", "date").orderBy(F.col("probability").desc_nulls_last(), "ticker")
    ranked = (
        scored.select("model_name", "date", "ticker", "probability")
        .join(numbered.select("date", "ticker", "place"), ["date", "ticker"])
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= picks)
    )
    wanted = F.coalesce(F.col("probability") >= threshold, F.lit(False))
    steps = F.explode(F.when(wanted, F.sequence(F.lit(0), F.lit(held))).otherwise(F.array(F.lit(0)))).alias("step")
    later = numbered.select("ticker", "place", F.struct("date", "close").alias("later"))
    followed = (
        ranked.select("model_name", "date", "rank", "ticker", wanted.alias("wanted"), "place", steps)
        .select("model_name", "date", "rank", "ticker", "wanted", (F.col("place") + F.col("step")).alias("place"))
        .join(later, ["ticker", "place"])
        .groupBy("model_name", "date", "rank", "wanted")
        .agg(F.sort_array(F.collect_list("later")).alias("path"))
        .select("model_name", "date", "rank", "wanted", F.col("path.date").alias("days"), F.col("path.close").alias("closes"))
    )

    def trade(pdf: pd.DataFrame) -> pd.DataFrame:
        money, positions, out = cash, [], []
        for day, rows in pdf.sort_values(["date", "rank"]).groupby("date"):
            due = [(days, path) for days, path in positions if len(days) > held and days[held] <= day]
            positions = [(days, path) for days, path in positions if len(days) <= held or days[held] > day]
            money += sum(stake * path[held] / path[0] - cost for _, path in due)
            bought = 0
            for row in rows[rows["wanted"]].itertuples():
                if money >= stake:
                    money -= stake
                    bought += 1
                    positions.append((list(row.days), row.closes))
            worth = sum(stake * path[bisect_right(days, day) - 1] / path[0] for days, path in positions)
            out.append((pdf["model_name"].iloc[0], day, bought, len(due), len(positions), money, money + worth))
        return pd.DataFrame(out, columns=[c.split()[0] for c in ACCOUNT.split(", ")])

    return followed.groupBy("model_name").applyInPandas(trade, ACCOUNT)


def trading_simulation(spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES,
                       warehouse: str | None = None) -> DataFrame:
    """How an account would have grown on each saved model's picks over the test period."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    scored = [
        rows.where("split = 'test'").select(F.lit(name).alias("model_name"), "date", "ticker", "probability")
        for name, rows in scores_by_model(spark, data_dir, names, warehouse).items()
    ]
    return account(reduce(DataFrame.unionByName, scored), repaired_prices(spark, data_dir, warehouse))
