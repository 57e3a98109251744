"""Revisions of bars, company lists over time, download plans and daily merges, on made-up rows."""

import datetime as dt
import time

from marketframe import schemas
from marketframe.plans import history, ingest

D = dt.date(2024, 1, 2)
UTC = dt.timezone.utc


def at(day, hour=12, month=1):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def downloads(spark, rows):
    """Made-up bars as (request, ticker, date, close) and requests as (request, ticker, time)."""
    bars = [(r, t, d, c, c, c, c, 5.0, None, when) for r, t, d, c, when in rows]
    requests = [(r, 1, 1, t, D, None, when, True) for r, t, when in sorted({(r, t, w) for r, t, _, _, w in rows})]
    return spark.createDataFrame(bars, schemas.BAR_DOWNLOADS), spark.createDataFrame(requests, schemas.DOWNLOAD_REQUESTS)


def test_revisions_follow_the_requests(spark):
    rows = [(1, "A", D, 1.0, at(2)), (2, "A", D, 1.0, at(3)), (3, "A", D, 2.0, at(4)), (4, "A", D, 1.0, at(5)),
            (5, "A", D, 9.0, at(6)), (6, "A", D, 1.0, at(6)), (6, "A", D, 1.0, at(6))]
    got = history.revisions(*downloads(spark, rows)).orderBy("valid_from").collect()
    stamps = [at(2), at(4), at(5)]
    assert [(r["close"], r["n_downloads"]) for r in got] == [(1.0, 2), (2.0, 1), (1.0, 2)]
    assert [r["valid_from"].astimezone(UTC) for r in got] == stamps
    assert [r["valid_to"] and r["valid_to"].astimezone(UTC) for r in got] == [*stamps[1:], None]


def test_newest_revisions_are_the_prices_table(spark, odd):
    newest = history.price_revisions(spark, odd).where("valid_to is null").select(*schemas.PRICE_COLUMNS)
    prices = ingest.clean_bars(spark, odd)
    assert newest.count() == prices.count() > 0 and newest.exceptAll(prices).count() == 0


def listing(*companies):
    """A made-up company list without closing tags, with an entity and one row that is too short."""
    head = "<p>List</p><table><tr><th>Symbol<th>Security<th>GICS Sector<th>Headquarters Location<th>Date added<th>Founded"
    rows = [f"<tr><td><a href='x'>{t}</a><td>{name} &amp; Co<td>Energy<td>Town, Land<td>2001-01-01<td>1999" for t, name in companies]
    return head + "".join(rows) + "<tr><td>SHORT</table><table><tr><td>other</table>"


def test_companies_join_change_leave_and_return(spark):
    pages = [
        (1, "u", at(1), listing(("A", "One"), ("B", "Two"), ("A", "Again"))),
        (2, "u", at(2), "<p>moved</p>"),
        (3, "u", at(3), listing(("A", "One"))),
        (4, "u", at(4), listing(("A", "New"), ("B", "Two"))),
        (5, "u", at(4), listing(("Z", "Later page of the same time"))),
        (6, "v", at(9), listing(("A", "One"))),
    ]
    got = history.listings(spark.createDataFrame(pages, schemas.LISTING_PAGES)).collect()
    spans = {(r["url"], r["ticker"], r["company"], r["valid_from"].astimezone(UTC).day,
              r["valid_to"] and r["valid_to"].astimezone(UTC).day) for r in got}
    assert spans == {("u", "A", "One & Co", 1, 4), ("u", "A", "New & Co", 4, None), ("u", "B", "Two & Co", 1, 3),
                     ("u", "B", "Two & Co", 4, None), ("v", "A", "One & Co", 9, None)}
