"""Evaluating probability signals as trades.

The functions take a *scored* table - ``date, ticker, probability,
growth_future_30d`` (plus ``split`` where needed) - from any model and
return the report tables: trades, periods, totals and the threshold sweep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import trades as tr
from marketframe.schemas import METRIC_COLUMNS, METRICS
from marketframe.session import checkpoint_root
from marketframe.sources.store import TableStore

REPORT_SCHEMA = METRICS


def trades_at(scored: DataFrame, threshold: float = 0.5, stake: float = tr.STAKE,
              cost: float = tr.ONE_WAY_COST) -> DataFrame:
    """Trades of one threshold with their P&L."""
    return tr.trade_pnl(tr.signals(scored, threshold), stake, cost)


def threshold_sweep(
    scored: DataFrame,
    model_name: str = "model",
    thresholds: Sequence[float] = tr.THRESHOLDS,
    grain: str = "trade",
    stake: float = tr.STAKE,
    cost: float = tr.ONE_WAY_COST,
    drop_unlabeled: bool = False,
) -> DataFrame:
    """One report row per threshold, zeros where a threshold trades nothing.

    All thresholds are evaluated together: each scored row is repeated for the
    thresholds it reaches and every metric is grouped by threshold.  Rows
    whose 30-row-ahead growth is unknown (each ticker's last rows) trade and
    count as misses by default; ``drop_unlabeled`` leaves them out.
    """
    if drop_unlabeled:
        scored = scored.where(F.col("growth_future_30d").isNotNull())
    checkpoint_root(scored.sparkSession)
    return _sweep(tr.kept_scores(scored, min(thresholds)), model_name, thresholds, grain, stake, cost)


def sweeps_by_grain(scored: DataFrame, model_name: str = "model", thresholds: Sequence[float] = tr.THRESHOLDS) -> DataFrame:
    """The threshold sweeps at both grains, with a first column ``grain``; ``scored`` is computed once."""
    checkpoint_root(scored.sparkSession)
    kept = tr.kept_scores(scored, min(thresholds))
    sweeps = [_sweep(kept, model_name, thresholds, grain, tr.STAKE, tr.ONE_WAY_COST).select(F.lit(grain).alias("grain"), "*") for grain in tr.GRAINS]
    return sweeps[0].unionByName(sweeps[1])


def _sweep(kept: DataFrame, model_name: str, thresholds: Sequence[float], grain: str, stake: float, cost: float) -> DataFrame:
    """The report rows of one grain from rows that ``kept_scores`` returned."""
    spark = kept.sparkSession
    trades = tr.trade_pnl(tr.sweep_signals(kept, thresholds), stake, cost)
    rep = tr.metrics(trades, grain, ["threshold"], stake)
    grid = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    full = grid.join(F.broadcast(rep), "threshold", "left")
    traded = F.col("total_trades").isNotNull()

    def zero_if_none(c: str):
        return F.when(traded, F.col(c)).otherwise(F.lit(0.0)).alias(c)

    return full.select(
        F.lit(model_name).alias("model_name"),
        "threshold",
        F.coalesce(F.col("total_trades"), F.lit(0)).cast("bigint").alias("total_trades"),
        zero_if_none("cagr"),
        zero_if_none("sharpe_ratio"),
        zero_if_none("max_drawdown"),
        zero_if_none("hit_rate"),
        zero_if_none("profit_factor"),
        zero_if_none("total_return"),
        F.when(traded, F.col("avg_trade_return")).otherwise(F.lit(0.0)).alias("avg_trade_return"),
        "estimated_capital",
        "total_net_pnl",
        "avg_daily_trades",
    )


def best_threshold(sweeps: DataFrame) -> DataFrame:
    """Per (model_name, grain) the threshold with the highest Sharpe ratio, ties to the smallest."""
    w = Window.partitionBy("model_name", "grain").orderBy(F.col("sharpe_ratio").desc(), F.col("threshold").asc())
    return (
        sweeps.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("model_name", "grain", "threshold", "sharpe_ratio")
    )


def trailing(scored: DataFrame, days: int = 549) -> DataFrame:
    """Scored rows dated on or after the latest scored date minus ``days``."""
    latest = scored.agg(F.max("date").alias("latest")).collect()[0]["latest"]
    if latest is None:
        return scored
    return scored.where(F.col("date") >= F.date_sub(F.lit(latest), days))


def period_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Net P&L and trade count per period at both grains."""
    trades = trades_at(scored, threshold)
    parts = [tr.periods(trades, g).select(F.lit(g).alias("grain"), "*") for g in tr.GRAINS]
    return parts[0].unionByName(parts[1])


def totals_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    return tr.trade_totals(trades_at(scored, threshold)).select(
        "total_trades", "total_net_pnl", "total_gross_pnl", "hit_rate", "avg_trade_return"
    )


def per_grain_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The metric columns at both grains for one threshold, one row per grain."""
    checkpoint_root(scored.sparkSession)
    trades = trades_at(tr.kept_scores(scored, threshold), threshold)
    parts = [tr.metrics(trades, g).select(F.lit(g).alias("grain"), "*") for g in tr.GRAINS]
    return parts[0].unionByName(parts[1])


def approx_capital(scored: DataFrame, thresholds: Sequence[float] = tr.THRESHOLDS,
                   accuracy: int = 10000) -> DataFrame:
    """Date-grain capital from an approximate 75th percentile, for very many dates."""
    spark = scored.sparkSession
    trades = tr.trade_pnl(tr.sweep_signals(scored, thresholds))
    per = tr.periods(trades, "date", ["threshold"])
    cap = tr.capital(per, ["threshold"], exact=False, accuracy=accuracy)
    grid = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return grid.join(F.broadcast(cap), "threshold", "left").select("threshold", "estimated_capital")


def write_metrics_reports(sweep: DataFrame, folder: str) -> None:
    """One JSON document per model: ``{model_name, threshold_analysis: [...]}``.

    Thresholds are listed in ascending order; the documents are partitioned
    by model name and only the given models' reports are replaced.
    """
    fields = [c for c in METRIC_COLUMNS if c != "model_name"]
    docs = sweep.groupBy("model_name").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("threshold_analysis")
    )
    replaced = docs.withColumn("report", F.col("model_name")).write.option("partitionOverwriteMode", "dynamic")
    replaced.mode("overwrite").partitionBy("report").json(
        folder, ignoreNullFields=False
    )


REPORT_DOC = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField(
            "threshold_analysis",
            T.ArrayType(T.StructType([f for f in METRICS.fields if f.name != "model_name"])),
        ),
    ]
)


def read_metrics_reports(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """Read the JSON reports back with a declared schema and flatten them; ``names`` limits them to some models."""
    layout = T.StructType([*REPORT_DOC.fields, T.StructField("report", T.StringType())])
    docs = spark.read.schema(layout).option("allowNonNumericNumbers", "true").json(folder)
    if names is not None:
        docs = docs.where(F.col("report").isin(*names))
    return docs.select("model_name", F.inline("threshold_analysis")).select(*METRIC_COLUMNS)


def metrics_report_round_trip(spark: SparkSession, sweep: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Store the reports of a sweep and read just these back; those of other models stay stored.

    The rows are checkpointed, as the next run replaces the files they are read from.
    """
    folder = TableStore(spark, warehouse).table_dir("metrics_reports")
    checkpoint_root(spark)
    sweep = sweep.checkpoint()
    write_metrics_reports(sweep, folder)
    names = [row[0] for row in sweep.select("model_name").distinct().collect()]
    return read_metrics_reports(spark, folder, names).checkpoint()


def prediction_rank(scored: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rank tickers within each date by descending probability (NULL last, ties by ticker).

    The window is partitioned by date: a partition holds one row per ticker
    trading that day.
    """
    w = Window.partitionBy("date").orderBy(F.col("probability").desc_nulls_last(), F.col("ticker").asc())
    return scored.select(
        "date", "ticker", "probability", F.row_number().over(w).cast("int").alias("rank"), *extra
    )


def _latest_rows(df: DataFrame, n: int) -> DataFrame:
    cols = ["date", "ticker", "close", "probability", "rank"]
    return df.select(*cols).orderBy(F.col("date").desc(), F.col("rank").desc()).limit(n).orderBy("date", "rank")


def latest_picks(scored: DataFrame, k: int = 3, n: int = 20) -> DataFrame:
    """The latest ``n`` best and ``n`` worst picks of a scored table with ``close``, by ``side``."""
    checkpoint_root(scored.sparkSession)
    ranked = prediction_rank(scored, extra=("close",)).checkpoint()
    sides = [
        picks.select(F.lit(side).alias("side"), "date", "ticker", "close", "probability", "rank")
        for side, picks in (("top", top_picks(ranked, k, n)), ("bottom", bottom_picks(ranked, k, n)))
    ]
    return sides[0].unionByName(sides[1])


def top_picks(ranked: DataFrame, k: int = 3, n: int = 20) -> DataFrame:
    """Ranks 1..k of each date (with ``close``); the latest ``n`` rows by date and rank."""
    return _latest_rows(ranked.where(F.col("rank") <= k), n)


def bottom_picks(ranked: DataFrame, k: int = 3, n: int = 20, per_date: bool = False) -> DataFrame:
    """The k worst ranks, judged by the ticker count N of the latest date (rank >= N - k + 1).

    The one N of the latest date is used for every date, so thinner dates give
    fewer or no rows; ``per_date`` judges each date by its own ticker count.
    """
    if per_date:
        counted = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("date")))
        return _latest_rows(counted.where(F.col("rank") >= F.col("_n") - k + 1), n)
    latest = ranked.agg(F.max("date").alias("d")).collect()[0]["d"]
    if latest is None:
        return _latest_rows(ranked, n)
    count_latest = ranked.where(F.col("date") == F.lit(latest)).select("ticker").distinct().count()
    return _latest_rows(ranked.where(F.col("rank") >= F.lit(count_latest - k + 1)), n)
