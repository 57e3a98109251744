import datetime as dt

import numpy as np
import pytest
from marketframe.plans import portfolio


def test_best_weights_beat_random_mixes():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 12):
        returns = rng.normal(0.002, 0.03, (104, n))
        returns[:, 0] += 0.01
        gain = lambda w: (returns @ w).mean() / (returns @ w).std(ddof=1)
        best = portfolio.best_weights(returns)
        assert best.min() >= 0 and best.sum() == pytest.approx(1)
        assert all(gain(best) >= gain(w) - 1e-9 for w in rng.dirichlet(np.full(n, 0.4), 4000))
    assert not portfolio.best_weights(-np.abs(returns)).any()


def test_twin_tickers_share_one_weight():
    returns = np.repeat(np.random.default_rng(1).normal(0.01, 0.02, (104, 1)), 3, axis=1)
    assert portfolio.best_weights(returns).sum() == pytest.approx(1)


def test_selections_of_the_landed_lists(spark, tiny):
    rows = portfolio.optimal_portfolio(spark, tiny).toPandas()
    sums = rows.groupby("list_name")[["weight", "amount"]].sum()
    assert np.allclose(sums.weight, 1) and np.allclose(sums.amount, 25000)
