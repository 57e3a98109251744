import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketframe.plans import features, models


@pytest.fixture(scope="module")
def planted(spark, tiny):
    """Model rows whose label is replaced by the rule growth_7d > 1 (made up for the test)."""
    rows, numeric = models.model_rows(features.feature_rows(spark, tiny))
    planted_rows = rows.withColumn("label", (F.col("growth_7d") > 1).cast("int")).checkpoint()
    return planted_rows, numeric


def _test_accuracy(scored):
    test = scored.where(F.col("split") == "test")
    hits = test.select(((F.col("probability") >= 0.5).cast("int") == F.col("label")).cast("double").alias("ok"))
    return hits.agg(F.avg("ok")).collect()[0][0]


def _nodes(model):
    return sorted(map(tuple, model.nodes.collect()))


def test_unknown_model_name_fails(spark, tiny):
    with pytest.raises(ValueError):
        models.predict_probability(spark, tiny, model_name="Nope")
