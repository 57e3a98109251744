"""Model jobs: fit, save, score and evaluate the three classifiers."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.scalar import zero_fill
from marketframe.ml.models import MODEL_NAMES, ModelParams, Scorer, fit, fit_exactly
from marketframe.operators import features as feat
from marketframe.operators import trades as tr
from marketframe.plans import trading
from marketframe.plans.features import feature_rows, model_feature_names
from marketframe.session import warehouse_for
from marketframe.sources.store import TableStore

log = logging.getLogger("marketframe")


def model_rows(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows the models read: split, label, zero-filled numeric features, categories.

    The feature table is checkpointed once (lineage cut in the session's
    checkpoint folder), so every model that follows reads it instead of
    recomputing landing and windows.
    """
    numeric = model_feature_names(features)
    rows = feat.temporal_split(features).select(
        "date", "ticker", "split",
        F.col(feat.LABEL).cast("int").alias("label"),
        *[zero_fill(c).alias(c) for c in numeric],
        "month", "weekday", "ticker_type", "close", "growth_future_30d",
    )
    return rows.checkpoint(eager=True), numeric


def _fit_save_score(spark: SparkSession, rows: DataFrame, numeric: Sequence[str], name: str,
                    params: ModelParams | None, warehouse: str | None) -> DataFrame:
    started = time.time()
    model = fit(name, rows, numeric, params)
    model.save(spark, warehouse)
    log.info("fitted and saved %s in %.1fs", name, time.time() - started)
    return model.transform(rows)


def fitted_probabilities(spark: SparkSession, data_dir: str, name: str, params: ModelParams | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Fit ``name`` on train+validation rows, save it, and score every row."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    rows, numeric = model_rows(feature_rows(spark, data_dir))
    scored = _fit_save_score(spark, rows, numeric, name, params, warehouse)
    return scored.select("date", "ticker", "split", "probability")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_probabilities(spark, data_dir, "RandomForest")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_probabilities(spark, data_dir, "DecisionTree")


def adaboost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_probabilities(spark, data_dir, "adaboost")


def predict_probability(spark: SparkSession, data_dir: str, model_name: str = "RandomForest",
                        warehouse: str | None = None) -> DataFrame:
    """Score every feature row with the saved model ``model_name`` (see ``saved_scores``)."""
    return saved_scores(spark, data_dir, model_name, warehouse).select("date", "ticker", "split", "probability")


def saved_scores(spark: SparkSession, data_dir: str, model_name: str, warehouse: str | None = None) -> DataFrame:
    """Every feature row with the probability that the saved model gives it (see ``scores_by_model``)."""
    return scores_by_model(spark, data_dir, (model_name,), warehouse)[model_name]


def scores_by_model(spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES,
                    warehouse: str | None = None) -> dict[str, DataFrame]:
    """The scores of every feature row by each saved model; the models share one copy of the rows.

    Raises on an unknown name.  When nothing has been saved under a name yet, the fitting job
    runs first and saves it.
    """
    warehouse = warehouse_for(spark, data_dir, warehouse)
    unknown = [n for n in names if n not in MODEL_NAMES]
    if unknown:
        raise ValueError(f"unknown model names {unknown}; expected some of {MODEL_NAMES}")
    rows, numeric = model_rows(feature_rows(spark, data_dir))
    scored = {}
    for name in names:
        try:
            model = Scorer.load(spark, name, warehouse)
        except FileNotFoundError:
            fit(name, rows, numeric).save(spark, warehouse)
            model = Scorer.load(spark, name, warehouse)
        scored[name] = model.transform(rows).select("date", "ticker", "split", "close", "growth_future_30d", "probability")
    return scored


def saved_model_picks(spark: SparkSession, data_dir: str, model_name: str = "adaboost",
                      warehouse: str | None = None) -> DataFrame:
    """The latest best and worst picks for 30-day growth by a saved model."""
    return trading.latest_picks(saved_scores(spark, data_dir, model_name, warehouse))


def saved_model_trailing_metrics(spark: SparkSession, data_dir: str, days: int = 549,
                                 warehouse: str | None = None) -> DataFrame:
    """Trade metrics of every saved model's signals over the last ``days`` days."""
    sweeps = [
        trading.threshold_sweep(trading.trailing(scored, days), name)
        for name, scored in scores_by_model(spark, data_dir, MODEL_NAMES, warehouse).items()
    ]
    return reduce(DataFrame.unionByName, sweeps)


def test_split_metrics_by_model(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Trade metrics of every fitted model on the rows that no model was fitted on."""
    sweeps = [
        trading.threshold_sweep(scored.where(F.col("split") == "test"), name)
        for name, scored in scores_by_model(spark, data_dir, MODEL_NAMES, warehouse).items()
    ]
    return reduce(DataFrame.unionByName, sweeps)


def walk_forward(rows: DataFrame, numeric: Sequence[str], params: ModelParams | None = None) -> DataFrame:
    """Score each calendar year with a tree fitted only on labels known before the year began.

    A row's label is known once its ticker has ``FUTURE_ROWS`` later rows.  ``rows`` are
    model rows (see ``model_rows``); years before any label was known are left out.  Every
    row with a known label is fitted on, whatever ``params.max_fit_rows`` says.
    """
    params = params or ModelParams()
    later = F.lead("date", feat.FUTURE_ROWS).over(Window.partitionBy("ticker").orderBy("date"))
    rows = rows.withColumns({"known_on": later, "year": F.year("date")}).checkpoint()
    parts = [rows.limit(0).select(*WALK_COLUMNS[:2], F.lit(0).cast("bigint").alias("fit_rows"), "growth_future_30d",
                                  F.lit(0.0).alias("probability"))]
    for year in sorted(r["year"] for r in rows.select("year").distinct().collect()):
        known = rows.where(F.col("known_on") < F.lit(dt.date(year, 1, 1)))
        fit_rows = known.count()
        if fit_rows:
            tree = fit_exactly("DecisionTree", known, known, numeric, params)
            scored = tree.transform(rows.where(F.col("year") == year))
            parts.append(scored.withColumn("fit_rows", F.lit(fit_rows).cast("bigint")).select(*WALK_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


WALK_COLUMNS = ("date", "ticker", "fit_rows", "growth_future_30d", "probability")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every year by a model that knew only the years before: a fair test of the signals."""
    return walk_forward(*model_rows(feature_rows(spark, data_dir)))


def model_round_trip(spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES,
                     params: ModelParams | None = None, warehouse: str | None = None) -> DataFrame:
    """Save each fitted model by name, load it back and score with both."""
    warehouse = warehouse_for(spark, data_dir, warehouse)
    rows, numeric = model_rows(feature_rows(spark, data_dir))
    out = None
    for name in names:
        model = fit(name, rows, numeric, params)
        model.save(spark, warehouse)
        loaded = Scorer.load(spark, name, warehouse)
        before = model.transform(rows).select("date", "ticker", F.col("probability").alias("before"))
        after = loaded.transform(rows).select("date", "ticker", F.col("probability").alias("after"))
        pair = before.join(after, ["date", "ticker"]).select(
            F.lit(name).alias("model_name"), "date", "ticker", "before", "after"
        )
        out = pair if out is None else out.unionByName(pair)
    return out


def evaluate(scored: DataFrame, name: str, thresholds: Sequence[float] = tr.THRESHOLDS,
             splits: Sequence[str] | None = None) -> DataFrame:
    """Threshold sweeps of one model's probabilities at both grains."""
    if splits is not None:
        scored = scored.where(F.col("split").isin(*splits))
    return trading.sweeps_by_grain(scored, name, thresholds)


def compare_on_features(spark: SparkSession, features: DataFrame, names: Sequence[str] = MODEL_NAMES,
                        params: ModelParams | None = None, warehouse: str | None = None) -> DataFrame:
    """Fit, save, score and evaluate each model on one (checkpointed) feature table.

    Each model's metrics at trade grain are also stored as its report.
    Raises on an unknown model name or an empty feature table before fitting.
    """
    unknown = [n for n in names if n not in MODEL_NAMES]
    if unknown:
        raise ValueError(f"unknown model names {unknown}; expected some of {MODEL_NAMES}")
    rows, numeric = model_rows(features)
    if rows.limit(1).count() == 0:
        raise ValueError("the feature table is empty; nothing to train on")
    reports = None
    for name in names:
        scored = _fit_save_score(spark, rows, numeric, name, params, warehouse)
        report = evaluate(scored.select("date", "ticker", "split", "probability", "growth_future_30d"), name)
        report = report.checkpoint(eager=True)
        trading.write_metrics_reports(report.where("grain = 'trade'").drop("grain"), TableStore(spark, warehouse).table_dir("metrics_reports"))
        reports = report if reports is None else reports.unionByName(report)
    return reports


def compare_models(spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES,
                   params: ModelParams | None = None, warehouse: str | None = None) -> DataFrame:
    """Fit, save, score and evaluate each model on the shared feature table.

    Returns one row per model, grain and threshold with the trade metrics;
    every scored row counts (training rows included, as the scores are
    mostly in-sample - use ``evaluate(..., splits=("test",))`` for
    out-of-sample metrics).
    """
    warehouse = warehouse_for(spark, data_dir, warehouse)
    return compare_on_features(spark, feature_rows(spark, data_dir), names, params, warehouse)


def with_retries(step: Callable[[], DataFrame], what: str, attempts: int = 3, wait_seconds: float = 1.0) -> DataFrame:
    """Run ``step`` up to ``attempts`` times; re-raise the last failure."""
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            log.exception("%s failed (attempt %d of %d)", what, attempt, attempts)
            if attempt == attempts:
                raise
            time.sleep(wait_seconds)
    raise RuntimeError("unreachable")
