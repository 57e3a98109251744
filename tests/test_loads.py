import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import bars as bar_ops
from marketframe.sources.store import KeyViolation, TableStore

KEY = ["date", "ticker"]


def test_first_load_refuses_repeated_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    d = dt.date(2024, 1, 1)
    bad = spark.createDataFrame([(d, "A", 1.0, 1.0, 1.0, 1.0, 1), (d, "A", 2.0, 2.0, 2.0, 2.0, 2)], schemas.PRICES)
    with pytest.raises(KeyViolation):
        store.write("first", bad, key=KEY)
    nulls = spark.createDataFrame([(None, "A", 1.0, 1.0, 1.0, 1.0, 1)], schemas.PRICES)
    with pytest.raises(KeyViolation):
        store.write("first", nulls, key=KEY)
    assert not store.exists("first")


def test_late_old_vintage_never_wins(spark):
    # Made-up downloads for the test: the older request lands last.
    d = dt.date(2024, 1, 2)
    rows = [
        (2, "X", d, 10.0, 10.0, 10.0, 10.0, 5.0, None, dt.datetime(2024, 1, 3)),
        (1, "X", d, 9.0, 9.0, 9.0, 9.0, 5.0, None, dt.datetime(2024, 1, 9)),
        (3, "X", d, float("nan"), float("nan"), float("nan"), float("nan"), float("nan"), None, dt.datetime(2024, 1, 9)),
        (2, "X", d, 10.0, 10.0, 10.0, 10.0, 5.0, None, dt.datetime(2024, 1, 3)),
    ]
    bars = spark.createDataFrame(rows, schemas.BAR_DOWNLOADS)
    req = spark.createDataFrame(
        [(1, 1, 1, "X", d, None, dt.datetime(2024, 1, 2), True),
         (2, 2, 1, "X", d, None, dt.datetime(2024, 1, 3), True),
         (3, 3, 1, "X", d, None, dt.datetime(2024, 1, 4), True)],
        schemas.DOWNLOAD_REQUESTS,
    )
    got = bar_ops.land_prices(bars, req).collect()
    assert len(got) == 1 and got[0]["close"] == 10.0 and got[0]["volume"] == 5


def _six_digits(v, mode):
    """v rounded to 6 significant digits of its shortest decimal form (either rule on a tie)."""
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

    d = Decimal(repr(float(v)))
    if d == 0:
        return 0.0
    exp = d.adjusted() - 5
    q = d.quantize(Decimal(1).scaleb(exp), rounding=ROUND_HALF_UP if mode == "half_up" else ROUND_HALF_EVEN)
    return float(q)


def test_normalize_columns_and_union_batches(spark):
    from marketframe.operators.companies import normalize_columns
    from marketframe.sources.landing import union_batches

    raw = spark.createDataFrame([("A", "x")], "`Symbol` string, `GICS Sector` string")
    assert normalize_columns(raw).columns == ["symbol", "gics_sector"]
    a = spark.createDataFrame([(1, "a")], "id int, v string")
    b = spark.createDataFrame([("b", 2), ("b", 2)], "v string, id int")
    c = spark.createDataFrame([(3,)], "id int")
    got = sorted(union_batches([a, b, c]).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["v"]) for r in got] == [(1, "a"), (2, "b"), (2, "b"), (3, None)]


def test_read_landed_folders_appends_runs(spark, tiny, odd):
    from marketframe.sources import landing

    both = landing.read_landed_folders(spark, [tiny, odd], "download_requests").count()
    assert both == landing.download_requests(spark, tiny).count() + landing.download_requests(spark, odd).count()


def test_landing_ignores_order_and_partitioning(spark, odd):
    from marketframe.sources import landing

    bars = landing.bar_downloads(spark, odd)
    requests = landing.download_requests(spark, odd)
    base = bar_ops.land_prices(bars, requests)
    shuffled = bar_ops.land_prices(bars.repartition(7).orderBy(F.rand(5)), requests.repartition(3))
    doubled = bar_ops.land_prices(bars.unionByName(bars).coalesce(1), requests)
    for other in (shuffled, doubled):
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
