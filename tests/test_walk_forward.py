"""Saved models in use: picks, trade metrics and fair scores, with planted rules."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F
from marketframe.plans import features, models, trading


def test_walk_forward_knows_only_earlier_labels(spark, tiny):
    rows, numeric = models.model_rows(features.feature_rows(spark, tiny))
    planted = rows.withColumn("label", (F.col("growth_7d") > 1).cast("int")).checkpoint()
    scored = models.walk_forward(planted, numeric).join(planted.select("date", "ticker", "label"), ["date", "ticker"]).toPandas()
    dates = {t: sorted(g.date) for t, g in rows.select("ticker", "date").toPandas().groupby("ticker")}
    for year, group in scored.groupby(scored.date.map(lambda d: d.year)):
        start = dt.date(year, 1, 1)
        assert set(group.fit_rows) == {sum(later < start for days in dates.values() for later in days[30:])}
    sure = scored[scored.fit_rows >= 1000]
    assert len(sure) and ((sure.probability >= 0.5) == (sure.label == 1)).mean() >= 0.95

    last_year = max(d.year for days in dates.values() for d in days)
    changed = planted.withColumn("label", F.when(F.year("date") == last_year, 1 - F.col("label")).otherwise(F.col("label")))
    again = models.walk_forward(changed, numeric).toPandas()
    key = ["date", "ticker"]
    assert again.sort_values(key).probability.tolist() == scored.sort_values(key).probability.tolist()


def test_saved_model_reports_use_its_own_scores(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "MODEL_NAMES", ("DecisionTree",))
    home = str(tmp_path)
    scored = models.saved_scores(spark, tiny, "DecisionTree", home).toPandas()
    keyed = {(r.date, r.ticker): r.probability for r in scored.itertuples()}
    picks = models.saved_model_picks(spark, tiny, "DecisionTree", home).collect()
    assert {r["side"] for r in picks} == {"top", "bottom"} and len(picks) <= 40
    assert all(keyed[r["date"], r["ticker"]] == r["probability"] for r in picks)
    since = scored.date.max() - dt.timedelta(days=549)
    for report, part in (
        (models.saved_model_trailing_metrics(spark, tiny, warehouse=home), scored[scored.date >= since]),
        (models.test_split_metrics_by_model(spark, tiny, warehouse=home), scored[scored.split == "test"]),
    ):
        totals = {r["threshold"]: r["total_trades"] for r in report.collect()}
        assert totals == {t: (part.probability >= t).sum() for t in trading.tr.THRESHOLDS}


def test_scores_are_computed_once_for_both_grains(spark):
    seen = spark.sparkContext.accumulator(0)

    def score(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(50).selectExpr("date_add(date'2024-01-01', int(id)) date", "'A' ticker", "0.6D probability", "1.1D growth_future_30d")
    report = models.evaluate(rows.mapInArrow(score, rows.schema), "model")
    assert report.where("total_trades = 50").count() == 6 and seen.value == 50
