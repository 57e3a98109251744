"""Feature jobs: labelled features, split, indicator dictionary, training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import features as feat
from marketframe.plans.ingest import clean_bars
from marketframe.session import warehouse_for
from marketframe.sources import landing
from marketframe.sources.store import TableStore


FEATURE_INPUTS = ("bar_downloads", "download_requests", "watchlists")


def feature_rows(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Labelled per-ticker features of every clean bar, computed once and kept.

    The first job that needs them stores them; later jobs and sessions read the stored
    table.  It is kept under a fingerprint of the landed files, so new or changed files
    lead to a new table.
    """
    store = TableStore(spark, warehouse_for(spark, data_dir, warehouse))
    name = f"features/{landing.fingerprint(spark, data_dir, FEATURE_INPUTS)}"
    if not store.exists(name):
        rows = feat.feature_table(clean_bars(spark, data_dir), landing.watchlists(spark, data_dir))
        store.write(name, rows, key=schemas.PRICE_KEY, check_key=False)
    return store.read(name)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled per-ticker features of every clean bar."""
    return feature_rows(spark, data_dir)


def ticker_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker with clean bars classified as US, EU, INDIA, CRYPTO or ERROR."""
    tickers = clean_bars(spark, data_dir).select("ticker").distinct()
    return feat.with_ticker_type(tickers, landing.watchlists(spark, data_dir)).select("ticker", "ticker_type")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``date, ticker, split`` of every feature row."""
    return feat.temporal_split(feature_rows(spark, data_dir).select("date", "ticker")).select(
        "date", "ticker", "split"
    )


def model_feature_names(features: DataFrame) -> list[str]:
    return feat.select_features(features.columns)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's numeric feature columns, numbered in feature-table order."""
    features = feature_rows(spark, data_dir)
    names = model_feature_names(features)
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, feature string"
    )


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator-column dictionary of month, weekday, ticker and ticker type."""
    return feat.dummy_levels(feature_rows(spark, data_dir))


def training_rows(features: DataFrame) -> DataFrame:
    """Zero-filled model features with label and split of a feature table."""
    names = model_feature_names(features)
    return feat.training_rows(feat.temporal_split(features), names)


def training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled feature rows with label and split.

    The train, validation, train+validation, test and all sets are filters of
    this table on ``split`` (see ``split_filter``).
    """
    return training_rows(feature_rows(spark, data_dir))


SETS = {
    "train": ("train",),
    "validation": ("validation",),
    "train_validation": ("train", "validation"),
    "test": ("test",),
    "all": ("train", "validation", "test"),
}


def split_filter(rows: DataFrame, name: str) -> DataFrame:
    """One of the five training sets (train, validation, train_validation, test, all)."""
    return rows.where(F.col("split").isin(*SETS[name]))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every model feature and level indicator with the label."""
    features = feature_rows(spark, data_dir)
    return feat.label_correlation(features, model_feature_names(features))


def ticker_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers and clean bars per ticker type, to audit the region lists.

    One grouped count per ticker over the bars (partial aggregate), then the
    small per-ticker table is typed and counted.
    """
    per_ticker = clean_bars(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    typed = feat.with_ticker_type(per_ticker, landing.watchlists(spark, data_dir))
    return typed.groupBy("ticker_type").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.sum("n_bars").alias("n_bars")
    )
