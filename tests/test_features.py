import datetime as dt

import pytest
from marketframe.plans import features
from marketframe.plans.sql import load_sql
from marketframe.schemas import PRICES, WATCHLISTS
from tests.helpers import assert_same_rows, sql_frame

KEY = ["date", "ticker"]


@pytest.mark.parametrize(
    "name,job,key",
    [
        ("feature_table", features.feature_table, KEY),
        ("temporal_split", features.temporal_split, KEY),
        ("ticker_type", features.ticker_type, ["ticker"]),
        ("one_hot_levels", features.one_hot_levels, ["variable", "level"]),
        ("training_sets", features.training_sets, KEY),
        ("ticker_type_counts", features.ticker_type_counts, ["ticker_type"]),
    ],
)
def test_job_matches_sql(spark, odd, name, job, key):
    assert_same_rows(job(spark, odd), sql_frame(odd, load_sql(name)), key)


def _bars(spark, rows):
    base = dt.date(2024, 1, 1)
    data = [
        (base + dt.timedelta(days=i), t, o, o, o, c, 100) for i, (t, o, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PRICES)


def test_select_features_twelve(spark, tiny):
    names = [r["feature"] for r in features.select_features(spark, tiny).orderBy("position").collect()]
    assert names == ["growth_1d", "growth_3d", "growth_7d", "growth_30d", "growth_90d", "growth_365d",
                     "sma10", "sma20", "growing_moving_average", "high_minus_low_relative", "volatility", "ln_volume"]
