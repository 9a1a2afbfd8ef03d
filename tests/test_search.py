"""Relevance of apps for a search, on a small made-up catalogue."""

from __future__ import annotations

import math

from tessera.plans.search import search_apps


def test_scores_follow_rarity_repetition_and_length(spark):
    rows = [("Chess Game", "Board"), ("Chess Game", "Board"), ("Chess Game", "Game"), ("Kids' ABC", None), ("ÑANDÚ run", "Game"), ("!!!", None)]
    catalog = spark.createDataFrame(rows, "app string, genres string")
    found = search_apps(catalog, ["Game chess", "ñandú", "nandu", "game GAME"]).collect()
    apps, mean = 4, (4 + 2 + 3 + 0) / 4

    def score(times, size, holding):
        return math.log(1 + (apps - holding + 0.5) / (holding + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * size / mean))

    expected = [
        ("Game chess", "Chess Game", score(2, 4, 2) + score(1, 4, 1)),
        ("Game chess", "ÑANDÚ run", score(1, 3, 2)),
        ("game GAME", "Chess Game", score(2, 4, 2)),
        ("game GAME", "ÑANDÚ run", score(1, 3, 2)),
        ("ñandú", "ÑANDÚ run", score(1, 3, 1)),
    ]
    assert [(r.search, r.app, round(r.score, 9)) for r in found] == [(s, a, round(x, 9)) for s, a, x in expected]
