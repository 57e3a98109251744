"""The trading account against a plain day-by-day replay, on made-up prices."""

import datetime as dt
import random

import pytest

from marketframe.plans import models, simulation

START = dt.date(2024, 1, 1)


def replay(rows, closes, cash, held):
    """Follow one model's account through every day, looking prices up as they come."""
    series = {}
    for (day, ticker), close in sorted(closes.items()):
        series.setdefault(ticker, []).append((day, close))
    positions, out = [], []
    for day in sorted({d for d, t in rows if (d, t) in closes}):
        sold = 0
        for p in list(positions):
            later = [x for x in series[p[0]] if x[0] > p[1]]
            if len(later) >= held and later[held - 1][0] <= day:
                cash += 100 * later[held - 1][1] / closes[p[1], p[0]] - 0.2
                positions.remove(p)
                sold += 1
        best = sorted((-p, t) for (d, t), p in rows.items() if d == day and (d, t) in closes)[:3]
        bought = 0
        for p, ticker in best:
            if -p >= 0.5 and cash >= 100:
                cash, bought = cash - 100, bought + 1
                positions.append((ticker, day))
        worth = sum(100 * [c for d, c in series[t] if d <= day][-1] / closes[b, t] for t, b in positions)
        out.append((day, bought, sold, len(positions), cash, cash + worth))
    return out


def test_account_equals_a_daily_replay(spark):
    r = random.Random(4)
    days = [START + dt.timedelta(days=i) for i in range(90)]
    closes = {(d, t): r.uniform(5, 50) for t in "ABCDEF" for d in days if r.random() < 0.8 and not (t == "F" and d > days[40])}
    scores = {m: {(d, t): r.randrange(3, 9) / 10 for t in "ABCDEF" for d in days if r.random() < 0.7} for m in ("m1", "m2")}
    scored = spark.createDataFrame([(m, d, t, p) for m, s in scores.items() for (d, t), p in s.items()], "model_name string, date date, ticker string, probability double")
    bars = spark.createDataFrame([(d, t, c) for (d, t), c in closes.items()] + [(days[3], "Z", None)], "date date, ticker string, close double")
    got = simulation.account(scored, bars, cash=1000.0, held=10).collect()
    for model, rows in scores.items():
        expected = replay(rows, closes, 1000.0, 10)
        found = sorted(tuple(g)[1:] for g in got if g.model_name == model)
        assert [f[:4] for f in found] == [e[:4] for e in expected]
        assert [x for f in found for x in f[4:]] == pytest.approx([x for e in expected for x in e[4:]])
    assert any(g.n_sold for g in got) and any(g.cash < 100 for g in got)
    assert simulation.account(scored.limit(0), bars).count() == 0


def test_saved_model_trades_its_test_rows(spark, tiny, tmp_path):
    home = str(tmp_path)
    got = simulation.trading_simulation(spark, tiny, ("DecisionTree",), home).toPandas().sort_values("date")
    tested = models.saved_scores(spark, tiny, "DecisionTree", home).where("split = 'test'")
    assert set(got.date) <= {row.date for row in tested.select("date").distinct().collect()}
    assert len(got) and got.date.is_unique and (got.n_bought <= 3).all() and (got.cash >= 0).all()
    assert ((got.n_bought - got.n_sold).cumsum() == got.n_open).all()
