"""File sources and sinks.

Readers never infer a schema unless asked to, since inference costs an extra pass over the
input; writers replace earlier output. Reader options are passed through so callers can fix
dialect details such as CSV escaping.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, optionally pruned to ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; the schema comes from the file footers."""
    return spark.read.parquet(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Read JSON Lines, inferring the schema unless one is given."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV file with a header; every column is text."""
    opts = {"header": "true", "inferSchema": "false", **options}
    return spark.read.options(**opts).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV file with a header and let Spark infer the column types (one extra pass)."""
    opts = {"header": "true", "inferSchema": "true", **options}
    return spark.read.options(**opts).csv(path)


def read_csv_declared(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = False, **options
) -> DataFrame:
    """Read a CSV file by position with a declared schema; unparsable cells become NULL."""
    opts = {"header": str(header).lower(), "sep": sep, "mode": "PERMISSIVE", **options}
    return spark.read.options(**opts).schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a text file as one row per line, in a single ``value`` column."""
    return spark.read.options(**options).text(path)


def _trim_control(col: Column) -> Column:
    """Strip leading and trailing spaces and control characters (code points up to U+0020)."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def split_delimited(
    lines: DataFrame,
    delimiter: str,
    names: Sequence[str],
    column: str = "value",
    trim_last: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Split each line on a literal ``delimiter`` into one text column per name.

    A missing field is NULL, fields past the last name are ignored and an empty middle field
    stays ``''``. Only the last field is trimmed, of spaces and control characters such as a
    carriage return. With ``strict`` a line with too few fields fails the job instead.
    """
    parts = F.split(F.col(column), _regex_literal(delimiter), -1)
    if strict:
        parts = F.when(F.size(parts) >= len(names), parts).otherwise(
            F.raise_error(F.concat(F.lit("too few fields in line: "), F.col(column)))
        )
    fields = []
    for i, name in enumerate(names):
        field = F.get(parts, i)
        if trim_last and i == len(names) - 1:
            field = _trim_control(field)
        fields.append(field.alias(name))
    keep = [c for c in lines.columns if c != column]
    return lines.select(*fields, *keep)


def _regex_literal(text: str) -> str:
    """Quote ``text`` so that Spark's regex-based split treats it literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table, replacing earlier output by default.

    Never overwrite a path that the same plan is reading from.
    """
    df.write.mode(mode).parquet(path)


@contextmanager
def open_writers(spark: SparkSession, n: int) -> Iterator[None]:
    """Let each task keep ``n`` partition folders open while it writes a partitioned table.

    Otherwise Spark sorts all rows of a task by partition first, in memory that grows with the task.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    # Spark turns to sorting as soon as the limit is reached.
    spark.conf.set(name, n + 1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], rebalance: bool = True) -> None:
    """Write a table partitioned by ``by``, replacing only the partitions present in ``df``.

    Dynamic overwrite stages new files and swaps each touched partition on commit, so a job
    stopped half way leaves the earlier partitions untouched and a rerun gives the same rows.
    With ``rebalance`` the rows are first redistributed by the partition columns, and adaptive
    execution merges small pieces and splits a partition value holding many rows, so each
    output partition gets a few files of reasonable size rather than one per input task.
    """
    if rebalance:
        df = df.hint("rebalance", *by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
