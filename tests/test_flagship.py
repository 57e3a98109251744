from marketframe.plans import ingest
from marketframe.plans.sql import load_sql
from tests.helpers import assert_same_rows, sql_frame


def test_land_price_downloads_matches_sql(spark, tiny):
    got = ingest.land_price_downloads(spark, tiny)
    assert_same_rows(got, sql_frame(tiny, load_sql("land_price_downloads")), ["date", "ticker"])


def test_land_price_downloads_odd_rows(spark, odd):
    got = ingest.land_price_downloads(spark, odd)
    assert_same_rows(got, sql_frame(odd, load_sql("land_price_downloads")), ["date", "ticker"])

