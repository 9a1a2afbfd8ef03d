"""How people move through the site, on small made-up requests with results set by hand or by linear algebra."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from support import data_root
from tessera.plans import navigation
from tessera.plans.referrals import REQUESTS, requests

START = dt.datetime(2025, 7, 13, 12, 0, 0)


def _requests(spark, rows):
    """Rows of (host, minute, path, status, referrer)."""
    at = [START + dt.timedelta(minutes=m) for _, m, *_ in rows]
    full = [(h, t, "GET", p, "HTTP/1.0", s, 1, r, "browser", t) for (h, _, p, s, r), t in zip(rows, at)]
    return spark.createDataFrame(full, REQUESTS)


def test_last_success_before_each_failure(spark):
    rows = [("a", 0, "/x", 200, ""), ("b", 5, "/x", 304, ""), ("a", 5, "/x", 404, ""), ("c", 3000, "/x", 404, ""),
            ("c", 3001, "/y", 404, ""), ("a", 3002, "/y", 200, ""), ("a", 3003, "/x", 500, ""), ("a", -99999, "/x", 404, "")]
    found = navigation.last_working(_requests(spark, rows)).collect()
    minutes = {(r.path, (r.event_time - START).total_seconds() / 60): r.last_worked for r in found}
    # A success in the same second is not before the failure.
    assert minutes == {("/x", 5): START, ("/x", 3000): START + dt.timedelta(minutes=5), ("/y", 3001): None, ("/x", -99999): None}


def _exact_ranks(links, follow=0.85):
    pages = sorted({p for a, b, _ in links for p in (a, b)})
    at = {p: i for i, p in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for a, b, share in links:
        moves[at[a], at[b]] += share
    moves[moves.sum(axis=1) == 0] = 1 / len(pages)
    ranks = np.linalg.solve(np.eye(len(pages)) - follow * moves.T, np.full(len(pages), (1 - follow) / len(pages)))
    return dict(zip(pages, ranks))


@pytest.mark.parametrize("source", ["hand", "odd"])
def test_page_ranks_solve_the_equations(spark, source):
    if source == "hand":
        site = f"https://{navigation.SITE.upper()}:443"
        clicks = [("/", "/a"), ("/", "/a"), ("/", "/b"), ("/a", "/a"), ("/a", "/b"), ("/b", "/end"), ("", "/"), ("/c?u=http://x/y", "/")]
        rows = [("h", i, to, 200, site + page) for i, (page, to) in enumerate(clicks)] + [("h", 99, "/a", 200, "https://other.example/z")]
        found = _requests(spark, rows)
    else:
        found = requests(spark, os.path.join(data_root(), source))
    links = navigation.followed_links(found)
    expected = _exact_ranks([tuple(r) for r in links.collect()])
    ranks = {r.path: r.importance for r in navigation.page_rank(links).collect()}
    assert ranks.keys() == expected.keys() and sum(ranks.values()) == pytest.approx(1)
    assert all(ranks[p] == pytest.approx(expected[p], rel=0.01) for p in ranks)
    if source == "hand":
        assert set(ranks) == {"/", "/a", "/b", "/end", "", "/c?u=http://x/y"}


def test_most_visits_open_at_once(spark):
    rows = [("a", 0, "/", 200, "")] + [("long", m, "/", 200, "") for m in range(10, 250, 20)] + [("b", 15, "/", 200, ""), ("b", 30, "/", 200, ""), ("c", 30, "/", 200, "")]
    found = navigation.peak_visits(_requests(spark, rows)).collect()
    hour = dt.timedelta(hours=1)
    expected = {START: (3, START + hour / 2)} | {START + hour * k: (1, START + hour * k) for k in (1, 2, 3)}
    assert {r.hour_start: (r.peak_visits, r.peak_at) for r in found} == expected
