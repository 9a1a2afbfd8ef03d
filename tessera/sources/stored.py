"""Stored tables that jobs derive from raw inputs, kept up to date file by file.

Every write makes a run, a folder of its own, so whoever reads an earlier result can go on
reading it. A small catalogue file beside the runs says which of them make up the table now, and
which input files each of them holds. Whoever wants the table compares that with the input as it
is: only files that no current run holds are processed, and a rerun from scratch takes the place of all
earlier runs. Catalogues are numbered and never changed, so readers see the old table or the new
one. The library never deletes runs; ``superseded_runs`` names those that can go.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import file_system, is_folder

# Runs of a table by folder name, each with its input files and their versions.
Runs = dict[str, dict[str, str]]


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file at ``path``, a file or a folder with subfolders, and its version (size and time)."""
    if is_folder(spark, path):
        # Spark lists large folders in parallel; the files' contents are not read.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        rows = files.select("path", "length", F.unix_millis("modificationTime")).collect()
        return {name: f"{size} {time}" for name, size, time in rows}
    fs, file = file_system(spark, path)
    status = fs.getFileStatus(file)
    return {status.getPath().toString(): f"{status.getLen()} {status.getModificationTime()}"}


def file_signature(spark: SparkSession, path: str) -> str:
    """Tells one version of an input from the next by the name, size and time of every file in it."""
    listed = "\n".join(sorted(f"{name} {version}" for name, version in input_files(spark, path).items()))
    return hashlib.sha1(listed.encode("utf-8")).hexdigest()[:20]


def _catalogues(spark: SparkSession, table: str) -> list[str]:
    fs, pattern = file_system(spark, f"{table}/catalogue-*.json")
    return sorted(s.getPath().toString() for s in fs.globStatus(pattern) or [])


def current_runs(spark: SparkSession, table: str) -> Runs:
    """The runs that make up ``table`` now; none before the first one was published."""
    found = _catalogues(spark, table)
    if not found:
        return {}
    fs, file = file_system(spark, found[-1])
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, table: str, runs: Runs) -> None:
    found = _catalogues(spark, table)
    number = int(found[-1].rsplit("/", 1)[1].split("-")[1]) + 1 if found else 0
    name = f"{number:010d}-{uuid.uuid4().hex}.json"
    # Readers look for finished catalogues only, so the text is complete before it gets its name.
    fs, draft = file_system(spark, f"{table}/draft-{name}")
    stream = fs.create(draft)
    try:
        stream.write(json.dumps(runs).encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(draft, file_system(spark, f"{table}/catalogue-{name}")[1]):
        raise OSError(f"Could not publish {table}/catalogue-{name}.")


def replace_table(spark: SparkSession, table: str, write: Callable[[str], None], files: dict[str, str] | None = None) -> str:
    """Let ``write(path)`` make the whole of ``table`` anew, from ``files``; returns the path."""
    run = f"run-{uuid.uuid4().hex}"
    write(f"{table}/{run}")
    _publish(spark, table, {run: files or {}})
    return f"{table}/{run}"


def refresh_table(
    spark: SparkSession, table: str, source: str, write: Callable[[Sequence[str], str], None], by_file: bool = True
) -> list[str]:
    """Paths of the runs that together hold every file of ``source``, after writing what is missing.

    ``write(files, path)`` processes those input files. A run is dropped, and its other files
    are processed again, when one of its files has changed or gone. Where the result depends on all
    files together, ``by_file=False`` makes the whole table anew on any change.
    """
    files = input_files(spark, source)
    runs = current_runs(spark, table)
    kept = {run: held for run, held in runs.items() if held and held.items() <= files.items()}
    if not by_file:
        kept = {run: held for run, held in kept.items() if held == files}
    missing = files.keys() - {name for held in kept.values() for name in held}
    if missing or not kept:
        run = f"run-{uuid.uuid4().hex}"
        write(sorted(missing), f"{table}/{run}")
        kept[run] = {name: files[name] for name in missing}
        _publish(spark, table, kept)
    return [f"{table}/{run}" for run in kept]


def read_files(spark: SparkSession, source: str, files: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of the Parquet ``files`` of ``source``; no files give no rows."""
    schema = spark.read.parquet(source).select(*columns).schema
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def superseded_runs(spark: SparkSession, table: str) -> list[str]:
    """Finished runs that are no longer part of ``table``, for whoever cleans up once nothing reads them."""
    fs, pattern = file_system(spark, f"{table}/run-*/_SUCCESS")
    finished = {s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []}
    return sorted(f"{table}/{run}" for run in finished - current_runs(spark, table).keys())
