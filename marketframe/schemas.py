"""Declared schemas of the landed inputs and of the stored tables."""

from pyspark.sql import types as T

BAR_DOWNLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

DOWNLOAD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("auto_adjust", T.BooleanType()),
    ]
)

QUOTE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

QUOTE_FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("quotes", T.ArrayType(QUOTE)),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

# The keyed prices table: one bar per (date, ticker).
PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
PRICE_KEY = ("date", "ticker")
PRICE_COLUMNS = tuple(f.name for f in PRICES.fields)

# The company dimension: one row per ticker.
COMPANIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
        T.StructField("date_added", T.StringType()),
    ]
)
COMPANY_KEY = ("ticker",)
COMPANY_COLUMNS = tuple(f.name for f in COMPANIES.fields)

ENRICHED_INDICATORS = ("ma_7", "ma_10", "ma_20", "ma_30", "ma_100", "macd", "rsi")
ENRICHED_COLUMNS = PRICE_COLUMNS + ENRICHED_INDICATORS + ("sector",)

EXTRACT_INDICATORS = ("ma_10", "ma_20", "ema_20", "momentum", "volatility", "next_day_return")
EXTRACT_COLUMNS = PRICE_COLUMNS + EXTRACT_INDICATORS

EXTRACT = T.StructType(
    list(PRICES.fields) + [T.StructField(c, T.DoubleType()) for c in EXTRACT_INDICATORS]
)

METRICS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("total_trades", T.LongType()),
        T.StructField("cagr", T.DoubleType()),
        T.StructField("sharpe_ratio", T.DoubleType()),
        T.StructField("max_drawdown", T.DoubleType()),
        T.StructField("hit_rate", T.DoubleType()),
        T.StructField("profit_factor", T.DoubleType()),
        T.StructField("total_return", T.DoubleType()),
        T.StructField("avg_trade_return", T.DoubleType()),
        T.StructField("estimated_capital", T.DoubleType()),
        T.StructField("total_net_pnl", T.DoubleType()),
        T.StructField("avg_daily_trades", T.DoubleType()),
    ]
)
METRIC_COLUMNS = tuple(f.name for f in METRICS.fields)
