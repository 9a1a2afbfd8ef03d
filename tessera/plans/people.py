"""Databases, managed tables and views: publish the person table through the session catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_root
from tessera.sources.files import read_table

PEOPLE = "people"
DATABASE = "tessera_people"
TABLE = "people"
SESSION_VIEW = "people_view"
GLOBAL_VIEW = "people_everywhere"

log = logging.getLogger(__name__)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_person_table(
    spark: SparkSession, database: str = DATABASE, table: str = TABLE, location: str | None = None
) -> str:
    """Create the database and the typed managed table if they are missing; return the table name.

    The database lives under ``location`` when given, so its files stay in a shared folder.
    """
    db = _quoted(database)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    name = f"{db}.{_quoted(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (id BIGINT, name STRING, age INT) USING parquet")
    return name


def load_person_table(people: DataFrame, name: str) -> None:
    """Replace the table's contents with ``people`` (by column position), so reloading is idempotent."""
    people.select("id", "name", "age").write.insertInto(name, overwrite=True)


def register_views(df: DataFrame, session_view: str, global_view: str) -> DataFrame:
    """Name ``df`` as a session view and as an application-wide view; return the latter.

    Creating the session view fails if the name is already taken; the application-wide view
    lives in ``global_temp`` and is visible from every session of the application.
    """
    df.createTempView(session_view)
    df.createOrReplaceGlobalTempView(global_view)
    return df.sparkSession.table(f"global_temp.{_quoted(global_view)}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of ``database`` plus the session's views, then the application-wide views."""
    own = spark.sql(f"SHOW TABLES IN {_quoted(database)}")
    shared = spark.sql("SHOW TABLES IN global_temp")
    return own.unionByName(shared)


def publish_people(
    spark: SparkSession,
    people: DataFrame,
    database: str = DATABASE,
    table: str = TABLE,
    session_view: str = SESSION_VIEW,
    global_view: str = GLOBAL_VIEW,
    location: str | None = None,
) -> DataFrame:
    """Create and load the person table, expose it through both views and read the global one back.

    The current database is switched to ``database`` for the work and restored afterwards.
    """
    previous = spark.catalog.currentDatabase()
    try:
        name = create_person_table(spark, database, table, location)
        spark.catalog.setCurrentDatabase(database)
        load_person_table(people, name)
        published = register_views(spark.table(name), session_view, global_view)
        for row in list_tables(spark, database).collect():
            log.info("catalog entry %s.%s temporary=%s", row.namespace, row.tableName, row.isTemporary)
        return published
    finally:
        spark.catalog.setCurrentDatabase(previous)


def catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the person table of ``folder`` and return the application-wide view's rows.

    A rerun in the same session first drops the session view it made before, which reads the
    person table and nothing else. Any other view of that name stays, and the job fails.
    """
    table = f"{_quoted(DATABASE)}.{_quoted(TABLE)}"
    if spark.catalog.tableExists(SESSION_VIEW) and spark.catalog.tableExists(f"{DATABASE}.{TABLE}"):
        if spark.table(SESSION_VIEW).sameSemantics(spark.table(table)):
            spark.catalog.dropTempView(SESSION_VIEW)
    location = f"{checkpoint_root(spark)}/tessera/catalog/{spark.sparkContext.applicationId}/{DATABASE}.db"
    return publish_people(spark, read_table(spark, folder, PEOPLE), location=location)
