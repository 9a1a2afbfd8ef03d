"""Reruns and grown inputs: earlier results stay readable and new files show up."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tessera.plans import apps, census, logs, people
from tessera.sources.stored import current_runs, superseded_runs
from tessera.streaming.logs import RAW_SCHEMA

LINE = 'a - - [13/Jul/2025:10:00:01 -0400] "GET /p HTTP/1.0" 200 5'


def test_a_result_can_be_read_after_a_rerun(spark, small_folder):
    for job in (apps.dedup_job, census.bad_rows_job, logs.parse_store_job):
        first = job(spark, small_folder)
        rows = job(spark, small_folder).count()
        assert first.count() == rows


def test_a_file_added_in_a_subfolder_shows_in_the_next_report(spark, tmp_path):
    path = f"{tmp_path}/access_lines.parquet"
    # Made-up log lines.
    spark.createDataFrame([(LINE, None)], RAW_SCHEMA).write.parquet(f"{path}/part=1")
    assert logs.status_job(spark, str(tmp_path)).first()[1] == 1
    spark.createDataFrame([(LINE, None)] * 2, RAW_SCHEMA).write.parquet(f"{path}/part=2")
    assert logs.status_job(spark, str(tmp_path)).first()[1] == 3


def test_a_view_of_someone_else_is_not_replaced(spark, small_folder):
    own = spark.newSession()
    own.range(1).createTempView(people.SESSION_VIEW)
    with pytest.raises(AnalysisException):
        people.catalog_job(own, small_folder)
    assert own.table(people.SESSION_VIEW).count() == 1
    own.catalog.dropTempView(people.SESSION_VIEW)
    assert people.catalog_job(own, small_folder).count() == people.catalog_job(own, small_folder).count()
    # Whoever replaces the job's own view keeps theirs too.
    own.range(3).createOrReplaceTempView(people.SESSION_VIEW)
    with pytest.raises(AnalysisException):
        people.catalog_job(own, small_folder)
    assert own.table(people.SESSION_VIEW).count() == 3


def test_residents_of_unknown_age_do_not_lower_the_median(spark, tmp_path):
    row = (1, "A", 11, "H", 1, 1000001, 1)
    columns = "district_code int, district string, district_hood_code int, hood string, hood_code int, district_section_code int, section_code int, age int, national_men int, national_women int, foreign_men int, foreign_women int"
    rows = [(*row, None, 50, 0, 0, 0), (*row, 30, 3, 0, 0, 0), (*row, 40, 4, 0, 0, 0)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/census_rows.parquet")
    assert [tuple(r) for r in census.median_age_job(spark, str(tmp_path)).collect()] == [("A", "H", 7, 40)]


def test_only_new_files_are_parsed_and_a_rerun_replaces_the_table(spark, tmp_path, monkeypatch):
    path, folder = f"{tmp_path}/access_lines.parquet", str(tmp_path)
    parsed = []
    write = logs.write_parsed_table
    monkeypatch.setattr(logs, "write_parsed_table", lambda lines, path: (parsed.append(lines.count()), write(lines, path)))
    # Made-up log lines, a few per delivery.
    for day, n in enumerate((3, 2, 4)):
        spark.createDataFrame([(LINE, None)] * n, RAW_SCHEMA).coalesce(1).write.parquet(f"{path}/day={day}")
        earlier = logs.parsed_log(spark, folder)
    logs.status_job(spark, folder).collect()
    assert parsed == [3, 2, 4] and earlier.count() == 9
    table = logs.parsed_table_path(spark, folder)
    assert len(current_runs(spark, table)) == 3 and not superseded_runs(spark, table)
    # A rerun leaves one current table, which the reports read; the earlier result is still there.
    assert logs.parse_store_job(spark, folder).count() == 9
    assert len(current_runs(spark, table)) == 1 and len(superseded_runs(spark, table)) == 3
    assert logs.status_job(spark, folder).first()[1] == 9 and parsed == [3, 2, 4, 9]
    assert earlier.count() == 9


def test_a_changed_or_removed_file_takes_its_rows_along(spark, tmp_path):
    path, folder = tmp_path / "access_lines.parquet", str(tmp_path)
    for day in range(2):
        spark.createDataFrame([(LINE, None)] * (day + 1), RAW_SCHEMA).coalesce(1).write.parquet(f"{path}/day={day}")
    assert logs.status_job(spark, folder).first()[1] == 3
    spark.createDataFrame([(LINE, None)] * 5, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/day=0")
    assert logs.status_job(spark, folder).first()[1] == 7
    spark.createDataFrame([], RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/day=1")
    assert logs.status_job(spark, folder).first()[1] == 5


def test_both_row_counts_of_the_quarantine_are_reported(spark, tmp_path, caplog):
    lines = [(LINE, None)] * 3 + [("cut off", None)]
    spark.createDataFrame(lines, RAW_SCHEMA).write.parquet(f"{tmp_path}/access_lines.parquet")
    assert logs.quarantine_job(spark, str(tmp_path)).count() == 1
    assert "3 rows parsed, 1 in quarantine" in caplog.text
