import pytest

from marketframe.plans import ingest, reports

KEY = ["date", "ticker"]

CASES = [
    ("create_prices_table", ingest.create_prices_table, KEY),
    ("html_first_table", ingest.html_first_table, ["page_id", "row_index"]),
    ("html_row_audit", ingest.html_row_audit, ["page_id", "row_index"]),
    ("date_bounds", reports.date_bounds, ["ticker"]),
    ("distinct_tickers", reports.distinct_tickers, ["ticker"]),
    ("top_tickers_by_bars", reports.top_tickers_by_bars, ["rank"]),
    ("ticker_means_since", reports.ticker_means_since, ["ticker"]),
    ("mean_close_histogram", reports.mean_close_histogram, ["bin"]),
    ("bars_since_with_week", reports.bars_since_with_week, KEY),
    ("sample_export", reports.sample_export, KEY),
    ("sample_mode_run", reports.sample_mode_run, KEY),
    ("filter_tickers_from_year", reports.filter_tickers_from_year, KEY),
    ("select_universe", reports.select_universe, KEY),
    ("missing_tickers", reports.missing_tickers, ["list_name", "ticker"]),
    ("failed_downloads", reports.failed_downloads, ["run_id", "ticker"]),
    ("companies_founded_since", reports.companies_founded_since, ["ticker"]),
    ("company_value_counts", reports.company_value_counts, ["attribute", "value"]),
    ("top_locations", reports.top_locations, ["rank"]),
    ("company_year_histograms", reports.company_year_histograms, ["series", "bin"]),
    ("preview_companies", reports.preview_companies, ["ticker"]),
    ("recent_tickers_by_sector", reports.recent_tickers_by_sector, ["sector"]),
    ("column_profile", reports.column_profile, ["table_name", "column_name"]),
]


def test_histogram_example(spark):
    from marketframe.operators.reports import histogram

    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 5, 10)], "value double")
    got = [r["n"] for r in histogram(df).orderBy("bin").collect()]
    assert got == [2, 1, 0, 0, 1, 0, 0, 0, 0, 1]
    const = histogram(spark.createDataFrame([(5.0,), (5.0,)], "value double")).orderBy("bin").collect()
    assert sum(r["n"] for r in const) == 2 and const[0]["lower"] == pytest.approx(4.995)


def test_approx_tickers_within_five_percent(spark, odd):
    from pyspark.sql import functions as F

    approx = {r["date"]: r["n_tickers"] for r in reports.approx_tickers_per_date(spark, odd).collect()}
    exact = {r["date"]: r["n"] for r in ingest.clean_bars(spark, odd).groupBy("date")
             .agg(F.countDistinct("ticker").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())
