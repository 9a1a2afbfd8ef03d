"""Team strengths against a direct minimisation on made-up results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.plans import matches


def test_strengths_minimise_the_penalised_error(spark):
    rng = random.Random(4)
    teams = ["A", "B", "C", "D", "a"]
    games = [(*rng.sample(range(5), 2), rng.randint(0, 5), rng.randint(0, 3)) for _ in range(40)]
    lines = [(f"{i}::2001::1::{teams[h]}::{teams[a]}::{x}::{y}::01/01/2001::{i}",) for i, (h, a, x, y) in enumerate(games)]
    # One further season with a single match.
    lines.append(("99::2002::1::A::B::3::1::01/01/2002::9",))
    found = matches.team_strength(matches.valid_matches(matches.load_matches(spark.createDataFrame(lines, "value string")))).collect()
    # Least squares with one more row per team, which asks for a strength of 0.
    rows, wanted = np.zeros((45, 6)), np.zeros(45)
    for i, (h, a, x, y) in enumerate(games):
        rows[i, [h, a, 5]] = 1, -1, 1
        wanted[i] = x - y
    rows[40:, :5] = np.eye(5)
    exact = np.linalg.lstsq(rows, wanted, rcond=None)[0]
    got = {r.team: r for r in found if r.season == "2001"}
    for i, team in enumerate(teams):
        assert got[team].strength == pytest.approx(exact[i], abs=1e-6)
        assert got[team].home_advantage == pytest.approx(exact[5], abs=1e-6)
        assert got[team].matches == sum(i in g[:2] for g in games)
    assert {r.team: r.strength for r in found if r.season == "2002"} == pytest.approx({"A": 0, "B": 0}, abs=1e-9)
