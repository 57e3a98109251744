"""Repaired prices, validity lookups and textbook indicators against plain Python."""

import math
import statistics
from collections import defaultdict

import pytest

from marketframe.operators.validity import as_of
from marketframe.plans import history
from marketframe.sources import landing


def sound(b):
    prices = (b.open, b.high, b.low, b.close)
    return all(p is not None and math.isfinite(p) and p > 0 for p in prices) and b.low <= min(b.open, b.close) and max(b.open, b.close) <= b.high


@pytest.fixture(scope="module")
def repaired(spark, odd):
    return {(r.date, r.ticker): r for r in history.repaired_prices(spark, odd).collect()}


def test_repaired_prices_match_plain_python(spark, odd, repaired):
    when = {r.request_id: (r.requested_at, r.request_id) for r in landing.download_requests(spark, odd).collect()}
    vintages = defaultdict(dict)
    for b in landing.bar_downloads(spark, odd).collect():
        if b.request_id in when and sound(b):
            vintages[b.date, b.ticker][when[b.request_id]] = b
    ratios = defaultdict(list)
    for (_, ticker), held in vintages.items():
        order = sorted(held)
        for old, new in zip(order, order[1:]):
            ratios[ticker, new].append(held[new].close / held[old].close)
    steps = {k: statistics.median(v) for k, v in ratios.items() if len(v) >= 3}
    steps = {k: v for k, v in steps.items() if not 0.9 < v < 1.1}
    assert steps and set(repaired) == set(vintages)
    for (date, ticker), held in vintages.items():
        newest = max(held)
        factor = math.prod(v for (t, w), v in steps.items() if t == ticker and w > newest)
        got, bar = repaired[date, ticker], held[newest]
        assert got.factor == pytest.approx(factor, rel=1e-12)
        assert (got.open, got.high, got.low, got.close) == pytest.approx(tuple(p * factor for p in (bar.open, bar.high, bar.low, bar.close)), rel=1e-12)
        known = bar.volume is not None and not math.isnan(bar.volume)
        assert got.volume == (math.floor(bar.volume / got.factor + 0.5) if known else None)


def test_sector_growth_counts_stocks_as_listed_then(spark, odd, repaired):
    last = {}
    for date, ticker in sorted(repaired):
        last[ticker, date.year * 12 + date.month] = repaired[date, ticker].close
    versions = defaultdict(list)
    for v in history.company_history(spark, odd).collect():
        versions[v.ticker].append(v)
    expected = defaultdict(list)
    for (ticker, month), close in last.items():
        if (ticker, month - 1) in last:
            at = f"{(month - 1) // 12:04d}-{(month - 1) % 12 + 1:02d}-01"
            held = [v for v in versions[ticker] if str(v.valid_from) <= at + " 00:00:00" and (v.valid_to is None or str(v.valid_to) > at + " 00:00:00")]
            if held:
                start = max(v.valid_from for v in held)
                sector = min((v for v in held if v.valid_from == start), key=lambda v: v.url).sector
                expected[at, sector].append(close / last[ticker, month - 1])
    got = {(str(r.month), r.sector): (r.n_tickers, r.growth) for r in history.sector_growth(spark, odd).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in expected.items()} and got


def test_version_valid_at_a_time(spark):
    # made-up versions: B's two pages overlap, the later one ends first
    versions = spark.createDataFrame(
        [("A", "x", "u", 1, 5), ("A", "y", "u", 5, None), ("B", "long", "u", 1, 90), ("B", "short", "v", 10, 20), ("B", "tie", "a", 10, 12)],
        "ticker string, sector string, url string, f int, t int",
    ).selectExpr("ticker", "sector", "url", "timestamp_ntz'2024-01-01' + f * interval 1 day valid_from", "timestamp_ntz'2024-01-01' + t * interval 1 day valid_to")
    points = spark.createDataFrame([(t, d) for t in "ABC" for d in (0, 1, 4, 5, 11, 15, 20, 89, 90, 400)], "ticker string, d int")
    points = points.selectExpr("*", "timestamp_ntz'2024-01-01' + d * interval 1 day at")
    got = {(r.ticker, r.d): r.sector for r in as_of(points, versions, "ticker", "at", prefer=["url"]).collect()}
    expected = {("A", d): None if d < 1 else "x" if d < 5 else "y" for d in (0, 1, 4, 5, 11, 15, 20, 89, 90, 400)}
    expected |= {("B", d): s for d, s in zip((0, 1, 4, 5, 11, 15, 20, 89, 90, 400), (None, "long", "long", "long", "tie", "short", "long", "long", None, None))}
    assert got == expected | {("C", d): None for d in (0, 1, 4, 5, 11, 15, 20, 89, 90, 400)}


def test_textbook_indicators_match_plain_python(spark, odd, repaired):
    got = {(r.date, r.ticker): r for r in history.technical_indicators(spark, odd).collect()}
    series = defaultdict(list)
    for key in sorted(repaired):
        series[key[1]].append(repaired[key])
    near = lambda a, b: abs(a - b) <= 1e-9 * max(a, b)
    assert set(got) == set(repaired)
    for bars in series.values():
        t = [(b.high + b.low + b.close) / 3 for b in bars]
        obv, atr, ranges = 0, None, [None]
        for i, b in enumerate(bars):
            frame, ts = bars[max(0, i - 13) : i + 1], t[max(0, i - 13) : i + 1]
            want = dict.fromkeys(("bop", "willr", "cci", "mfi", "atr"))
            before = bars[i - 1].close if i else -1
            obv += (b.volume or 0) * ((b.close > before) - (b.close < before))
            if b.high > b.low:
                want["bop"] = (b.close - b.open) / (b.high - b.low)
            if i >= 13:
                high, low, m = max(x.high for x in frame), min(x.low for x in frame), sum(ts) / 14
                want["willr"] = -100 * (high - b.close) / (high - low) if high > low else None
                want["cci"] = None if near(max(ts), min(ts)) else (t[i] - m) / (0.015 * sum(abs(x - m) for x in ts) / 14)
            if i:
                ranges.append(max(b.high, before) - min(b.low, before))
            if i >= 14:
                flows = [(t[j] - t[j - 1], t[j] * (bars[j].volume or 0)) for j in range(i - 13, i + 1) if not near(t[j], t[j - 1])]
                up, down = sum(f for d, f in flows if d > 0), sum(f for d, f in flows if d < 0)
                want["mfi"] = 100 * up / (up + down) if up + down else None
                atr = sum(ranges[1:15]) / 14 if i == 14 else (13 * atr + ranges[i]) / 14
                want["atr"] = atr
            r = got[b.date, b.ticker]
            assert r.obv == obv
            for name, value in want.items():
                assert r[name] == (None if value is None else pytest.approx(value, rel=1e-6, abs=1e-6)), (name, i)
