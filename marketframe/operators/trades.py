"""Trade metrics of probability signals.

A scored row (``date, ticker, probability, growth_future_30d``) becomes a
trade when its probability reaches a threshold.  Each trade stakes a fixed
amount for 30 rows; its P&L follows from the 30-row-ahead growth.  Metrics
are plain grouped aggregates over the trades and over *periods*:

* grain ``trade`` - every trade is its own period, ordered by ticker, date;
* grain ``date``  - one period per trade date, ordered by date.

Everything is grouped by caller-given columns (model, threshold), so a whole
threshold sweep is one set of aggregates instead of one pass per threshold.
Per-period series are never gathered into one task: at trade grain the
numbering and the drawdown are computed per (group, ticker) and stitched
together over the small per-ticker summary table; at date grain a group holds
one row per trade date.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.scalar import flag

STAKE = 100.0
ONE_WAY_COST = 0.001
HOLDING_ROWS = 30
PERIODS_PER_YEAR = 252
DAYS_PER_YEAR = 365.25
THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75)
GRAINS = ("trade", "date")

_UNBOUNDED = Window.unboundedPreceding


def signals(scored: DataFrame, threshold: float) -> DataFrame:
    """Scored rows whose probability reaches ``threshold`` (NULL never trades)."""
    return scored.where(F.col("probability") >= F.lit(threshold))


def sweep_signals(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """One row per (threshold, trade): each scored row repeated for every threshold it reaches."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    reached = F.filter(ts, lambda t: F.col("probability") >= t)
    return scored.select("*", F.explode(reached).alias("threshold"))


def kept_scores(scored: DataFrame, threshold: float) -> DataFrame:
    """The columns and rows that trades at ``threshold`` or above need, checkpointed.

    Rows are kept before they are repeated for every threshold they reach.
    """
    return signals(scored, threshold).select("date", "ticker", "probability", "growth_future_30d").checkpoint()


def trade_pnl(trades: DataFrame, stake: float = STAKE, cost: float = ONE_WAY_COST) -> DataFrame:
    """Gross, cost, net P&L and success flag of each trade; NULL growth gives NULL P&L."""
    g = F.col("growth_future_30d")
    gross = F.lit(stake) * (g - F.lit(1.0))
    costs = -F.lit(stake) * (F.lit(cost) * F.lit(2.0))
    return trades.withColumns(
        {
            "gross_pnl": gross,
            "transaction_costs": costs,
            "net_pnl": gross + costs,
            "trade_success": flag(g > F.lit(1.0)),
        }
    )


def _net0() -> Column:
    return F.coalesce(F.col("net_pnl"), F.lit(0.0))


def periods(trades: DataFrame, grain: str, group: Sequence[str] = ()) -> DataFrame:
    """Net P&L and trade count per period: ``group..., seq, ticker, date, net_pnl, n_trades``."""
    group = list(group)
    if grain == "date":
        per = trades.groupBy(*group, "date").agg(
            F.sum(_net0()).alias("net_pnl"), F.count(F.lit(1)).alias("n_trades")
        )
        w = Window.partitionBy(*group).orderBy("date")
        return per.select(
            *group,
            F.row_number().over(w).cast("bigint").alias("seq"),
            F.lit(None).cast("string").alias("ticker"),
            "date",
            "net_pnl",
            "n_trades",
        )
    if grain != "trade":
        raise ValueError(f"unknown grain {grain!r}")
    # Trade grain: number trades within (group, ticker), then shift by the trade
    # count of all earlier tickers, taken from the small per-ticker table.
    counts = trades.groupBy(*group, "ticker").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group).orderBy("ticker").rowsBetween(_UNBOUNDED, -1)
    offsets = counts.select(*group, "ticker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*group, "ticker").orderBy("date")
    numbered = trades.select(*group, "ticker", "date", _net0().alias("net_pnl"),
                             F.row_number().over(within).alias("rn"))
    return numbered.join(offsets, [*group, "ticker"]).select(
        *group,
        (F.col("offset") + F.col("rn")).cast("bigint").alias("seq"),
        "ticker",
        "date",
        "net_pnl",
        F.lit(1).cast("bigint").alias("n_trades"),
    )


def trade_totals(trades: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Counts, P&L sums, hit rate, mean net P&L, profit factor and trade date span."""
    net = F.col("net_pnl")
    wins = F.sum(F.when(net > 0, net))
    losses = F.abs(F.sum(F.when(net < 0, net)))
    agg = trades.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.coalesce(F.sum(net), F.lit(0.0)).alias("total_net_pnl"),
        F.coalesce(F.sum("gross_pnl"), F.lit(0.0)).alias("total_gross_pnl"),
        (F.avg(F.col("trade_success").cast("double")) * F.lit(100.0)).alias("hit_rate"),
        F.avg(net).alias("avg_trade_return"),
        F.coalesce(wins, F.lit(0.0)).alias("_wins"),
        F.coalesce(losses, F.lit(0.0)).alias("_losses"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    pf = (
        F.when(F.col("_losses") > 0, F.col("_wins") / F.col("_losses"))
        .when(F.col("_wins") > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0))
    )
    return agg.withColumn("profit_factor", pf).drop("_wins", "_losses")


def capital(per: DataFrame, group: Sequence[str] = (), stake: float = STAKE,
            holding: int = HOLDING_ROWS, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Estimated capital (stake x holding x 75th percentile of trades per period).

    ``exact`` uses the interpolating percentile, which keeps one counter per
    distinct trade count; otherwise an approximate percentile with the given
    accuracy (rank error about 1/accuracy of the period count).
    """
    n = F.col("n_trades").cast("double")
    q = F.percentile(n, 0.75) if exact else F.percentile_approx(n, 0.75, accuracy).cast("double")
    return per.groupBy(*group).agg(
        (F.lit(stake) * F.lit(float(holding)) * q).alias("estimated_capital"),
        F.avg(n).alias("avg_daily_trades"),
        F.count(F.lit(1)).alias("n_periods"),
    )


def sharpe(per: DataFrame, cap: DataFrame, group: Sequence[str] = (), stake: float = STAKE) -> DataFrame:
    """Annualised mean / sample deviation of per-period returns (no risk-free rate)."""
    group = list(group)
    k = F.col("estimated_capital")
    joined = per.join(F.broadcast(cap.select(*group, "estimated_capital")), group) if group else \
        per.crossJoin(F.broadcast(cap.select("estimated_capital")))
    r = F.when(k > 0, F.col("net_pnl") / k).otherwise(F.col("net_pnl") / F.lit(stake))
    stats = joined.groupBy(*group).agg(
        F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    value = F.when(
        (F.col("_n") > 1) & (F.col("_sd") > 0),
        F.col("_mean") / F.col("_sd") * F.lit(math.sqrt(PERIODS_PER_YEAR)),
    ).otherwise(F.lit(0.0))
    return stats.select(*group, value.alias("sharpe_ratio"))


def lowest_drawdown(per: DataFrame, grain: str, group: Sequence[str] = ()) -> DataFrame:
    """``group..., drawdown``: min over periods of (cumulative net - running peak).

    The peak starts at the first cumulative value.  At trade grain each
    (group, ticker) run is reduced to its total, lowest and highest prefix sum
    and internal drawdown; a window over the per-ticker table then adds the
    net of all earlier tickers (offset) and their highest cumulative value
    (earlier peak): the drawdown inside ticker t is
    ``min(internal_t, offset_t + lowest_prefix_t - earlier_peak_t)``.
    """
    group = list(group)
    if grain == "date":
        run = Window.partitionBy(*group).orderBy("seq").rowsBetween(_UNBOUNDED, 0)
        cum = per.select(*group, F.sum("net_pnl").over(run).alias("cum"), "seq")
        dd = cum.select(*group, (F.col("cum") - F.max("cum").over(run)).alias("dd"))
        return dd.groupBy(*group).agg(F.min("dd").alias("drawdown"))
    run = Window.partitionBy(*group, "ticker").orderBy("seq").rowsBetween(_UNBOUNDED, 0)
    prefix = per.select(*group, "ticker", "seq", "net_pnl", F.sum("net_pnl").over(run).alias("p"))
    inner = prefix.withColumn("dd", F.col("p") - F.max("p").over(run))
    tick = inner.groupBy(*group, "ticker").agg(
        F.sum("net_pnl").alias("total"),
        F.min("p").alias("lo"),
        F.max("p").alias("hi"),
        F.min("dd").alias("inner_dd"),
    )
    before = Window.partitionBy(*group).orderBy("ticker").rowsBetween(_UNBOUNDED, -1)
    with_offset = tick.withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0.0)))
    with_peak = with_offset.withColumn("earlier_peak", F.max(F.col("offset") + F.col("hi")).over(before))
    cand = F.least(F.col("inner_dd"), F.col("offset") + F.col("lo") - F.col("earlier_peak"))
    return with_peak.groupBy(*group).agg(F.min(cand).alias("drawdown"))


def metrics(trades: DataFrame, grain: str, group: Sequence[str] = (), stake: float = STAKE) -> DataFrame:
    """All report columns for every group that has trades.

    The trades are read by five aggregates (totals, periods, capital, Sharpe,
    drawdown), so derive them from scored rows that are stored or checkpointed
    (see ``kept_scores``).
    """
    group = list(group)
    trades = trades.select(*group, "ticker", "date", "net_pnl", "gross_pnl", "trade_success")
    totals = trade_totals(trades, group)
    per = periods(trades, grain, group)
    cap = capital(per, group, stake)
    sr = sharpe(per, cap, group, stake)
    dd = lowest_drawdown(per, grain, group)
    parts = cap.join(sr, group) if group else cap.crossJoin(sr)
    parts = parts.join(dd, group) if group else parts.crossJoin(dd)
    rep = totals.join(parts, group) if group else totals.crossJoin(parts)
    k = F.col("estimated_capital")
    n = F.col("total_net_pnl")
    years = F.datediff("last_date", "first_date") / F.lit(DAYS_PER_YEAR)
    growth = (k + n) / k
    cagr = (
        F.when(k <= 0, F.lit(0.0))
        .when(years <= 0, F.lit(0.0))
        .when(growth < 0, F.lit(None).cast("double"))
        .otherwise((F.pow(growth, F.lit(1.0) / years) - F.lit(1.0)) * F.lit(100.0))
    )
    total_return = F.when(k > 0, n / k * F.lit(100.0)).otherwise(F.lit(0.0))
    max_dd = F.when(k > 0, F.col("drawdown") / k).otherwise(F.col("drawdown")) * F.lit(100.0)
    return rep.select(
        *group,
        "total_trades",
        cagr.alias("cagr"),
        "sharpe_ratio",
        max_dd.alias("max_drawdown"),
        "hit_rate",
        "profit_factor",
        total_return.alias("total_return"),
        "avg_trade_return",
        "estimated_capital",
        "total_net_pnl",
        "avg_daily_trades",
        "total_gross_pnl",
        "first_date",
        "last_date",
    )
