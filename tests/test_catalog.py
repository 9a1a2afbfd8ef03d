"""Databases, managed tables and views through the session catalog."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tessera.plans.people import list_tables, publish_people, register_views


def _people(spark):
    # Made-up people, with a NULL name, padding and a negative age.
    rows = [(1, "Ana", 30), (2, None, None), (3, "  BEA ", -1)]
    return spark.createDataFrame(rows, "id bigint, name string, age int")


def test_publish_creates_loads_and_restores_database(spark, tmp_path):
    before = spark.catalog.currentDatabase()
    location = str(tmp_path / "db")
    got = publish_people(spark, _people(spark), "people_test_db", "people", "people_test_view", "people_test_global", location)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Ana", 30), (2, None, None), (3, "  BEA ", -1)]
    assert spark.catalog.currentDatabase() == before
    names = {r.tableName for r in list_tables(spark, "people_test_db").collect()}
    assert {"people", "people_test_view", "people_test_global"} <= names
    # The application-wide view is visible from another session; the session view is not.
    other = spark.newSession()
    assert other.table("global_temp.people_test_global").count() == 3
    assert not other.catalog.tableExists("people_test_view")
    # Loading again replaces the contents instead of adding to them.
    spark.catalog.dropTempView("people_test_view")
    again = publish_people(spark, _people(spark), "people_test_db", "people", "people_test_view", "people_test_global", location)
    assert again.count() == 3


def test_session_view_name_cannot_be_taken_twice(spark):
    df = spark.range(2)
    register_views(df, "taken_view", "taken_global")
    with pytest.raises(AnalysisException):
        register_views(df, "taken_view", "taken_global")
