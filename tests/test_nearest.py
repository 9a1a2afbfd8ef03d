"""Nearest postal codes where places coincide, lie far apart or across the date line."""

from __future__ import annotations

from tessera.plans import zips
from tessera.plans.zips import nearest


def test_crowded_remote_and_misplaced_codes(spark):
    # Made-up codes: thirty at one point, two across the 180th meridian, a remote one and two without a place.
    places = {f"a{i:02d}": [10.0, 50.0] for i in range(30)} | {"w": [179.99, 0.0], "e": [-179.99, 0.0], "far": [0.0, -89.0]}
    rows = [(z, loc, 1) for z, loc in places.items()] + [("none", None, 1), ("odd", [1.0], 1)]
    found = {}
    for r in nearest(spark.createDataFrame(rows, "zip string, loc array<double>, pop bigint")).collect():
        found.setdefault(r.zip, {})[r.rank] = (r.neighbour, r.distance_km)
    assert found.keys() == places.keys() and all(sorted(n) == [1, 2, 3, 4, 5] for n in found.values())
    assert [found["a00"][k] for k in range(1, 6)] == [(f"a{k:02d}", 0.0) for k in range(1, 6)]
    assert [found["a20"][k][0] for k in range(1, 6)] == ["a00", "a01", "a02", "a03", "a04"]
    assert found["w"][1] == ("e", 2.224) and found["e"][1] == ("w", 2.224)
    assert found["far"][5][1] > 9000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catchment_gathers_nothing_on_the_driver(spark):
    codes = spark.createDataFrame([("a", [10.0, 50.0], 1), ("b", [10.1, 50.0], 2)], "zip string, loc array<double>, pop bigint")
    found = zips.catchment(codes)
    assert "Broadcast" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("a", 2, 3), ("b", 2, 3)]


def test_search_for_neighbours_gathers_nothing_on_the_driver(spark):
    codes = spark.createDataFrame([("a", 6371.0, 0.0, 0.0), ("b", 6371.0, 1.0, 0.0)], "zip string, x double, y double, z double")
    near = codes.toDF("neighbour", "near_x", "near_y", "near_z")
    pairs = zips._within_reach(codes, near, 8)
    assert "Broadcast" not in _plan(pairs) and pairs.count() == 4
