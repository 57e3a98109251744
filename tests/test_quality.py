"""Measures of models and features, stored reports and table summaries against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import distributions
from marketframe.plans import features, ingest, models, overview
from marketframe.sources.store import TableStore


@pytest.fixture(scope="module")
def noisy(spark, tiny):
    rows, numeric = models.model_rows(features.feature_rows(spark, tiny))
    return rows.withColumn("label", ((F.col("growth_7d") > 1) != (F.xxhash64("date", "ticker") % 9 == 0)).cast("int")).checkpoint(), numeric


def test_largest_gap_of_distributions(spark):
    r = random.Random(3)
    values = {"x": ([1, 2, 3, 4], [3, 4, 5]), "same": ([1, 2] * 5, [2, 1]), "none": ([1], [])}
    values["many"] = ([r.gauss(0, 1) for _ in range(700)], [r.gauss(0.2, 1) for _ in range(500)])
    rows = [(g, s, float(v)) for g, sides in values.items() for s, held in zip("ab", sides) for v in held]
    got = {r.g: r.distance for r in distributions.largest_gap(spark.createDataFrame(rows, "g string, side string, value double"), "g").collect()}
    a, b = values["many"]
    gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert got == {"x": 0.5, "same": 0.0, "none": None, "many": pytest.approx(gap)}


def test_periods_come_from_daily_summaries(spark, odd, tmp_path):
    store, bars = TableStore(spark, str(tmp_path)), ingest.clean_bars(spark, odd).checkpoint()
    overview.refresh_summaries(store, bars)
    held = defaultdict(list)
    for b in bars.collect():
        for period in (str(b.date)[:7], str(b.date)[:4]):
            held[period].append(b)
    got = {r.period: r for r in overview.period_report(store.read(overview.SUMMARIES)).collect()}
    assert set(got) == set(held)
    for period, some in held.items():
        volumes = sorted(b.volume for b in some if b.volume is not None)
        assert got[period].n_bars == len(some)
        assert got[period].n_tickers == pytest.approx(len({b.ticker for b in some}), rel=0.05)
        if volumes:
            low, high = int(0.48 * (len(volumes) - 1)), -int(-0.52 * (len(volumes) - 1) // 1)
            assert volumes[low] <= got[period].typical_volume <= volumes[high] and got[period].typical_volume in volumes
        else:
            assert got[period].typical_volume is None
    day = max(b.date for b in bars.collect())
    more = bars.unionByName(spark.createDataFrame([(day, "NEW", 1.0, 1.0, 1.0, 1.0, 7)], schemas.PRICES))
    before = store.current(overview.SUMMARIES)
    overview.refresh_summaries(store, bars)
    assert store.current(overview.SUMMARIES) == before
    overview.refresh_summaries(store, more)
    after = store.current(overview.SUMMARIES)
    assert [y for y in after.years if after.years[y] != before.years.get(y)] == [str(day.year)]
    changed = store.read_version(after).exceptAll(store.read_version(before)).collect()
    assert [r.date for r in changed] == [day]


def test_descriptions_show_columns_and_first_values(spark):
    rows = spark.createDataFrame([("B", dt.date(2024, 1, 2), 0.1), ("A", None, None), ("B", dt.date(2024, 1, 1), 2.0)], "ticker string, date date, close double")
    got = {r.column_name: r for r in overview.describe(rows, "t", n=2).collect()}
    assert [(r.position, r.data_type, r.n_rows, r.first_values) for r in (got["ticker"], got["date"], got["close"])] == [
        (1, "string", 3, ["A", "B"]), (2, "date", 3, [None, "2024-01-01"]), (3, "double", 3, [None, "2.0"])]
    empty = overview.describe(rows.limit(0), "t").collect()
    assert [(r.n_rows, r.first_values) for r in empty] == [(0, [])] * 3
