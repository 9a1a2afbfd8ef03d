"""Readers and writers, through real files written for the test."""

from __future__ import annotations

import csv
import json

from pyspark.sql import functions as F

from tessera.plans.apps import clean_catalog, read_catalog_file
from tessera.plans.census import clean_census, read_census_file
from tessera.plans.episodes import read_episode_file, season_means
from tessera.plans.matches import load_matches, read_match_file
from tessera.plans.zips import populous, populous_sql, read_zip_file
from tessera.sources import read_parquet, write_parquet, write_partitioned
from tessera.sources.files import open_writers


def test_census_file_reads_by_position_and_cleans(spark, tmp_path):
    path = tmp_path / "census.csv"
    # Made-up register rows: a header line, padding, quotes, empty counts and a padded number.
    path.write_text(
        "cod_distrito;desc_distrito;cod_dist_barrio;desc_barrio;cod_barrio;cod_dist_seccion;cod_seccion;cod_edad_int;a;b;c;d\n"
        '1;CENTRO   ;11;"SOL" ;1;1000001;1;30;5;;2;\n'
        '2; "RETIRO" ;21;NIÑO JESÚS\t;1;2000001;1; 7;;;;1\n',
        encoding="utf-8",
    )
    raw = read_census_file(spark, str(path))
    rows = clean_census(raw).collect()
    assert len(rows) == 3
    header, first, second = rows
    assert header.district_code == 0 and header.district == "desc_distrito"
    assert first.district == "CENTRO" and first.hood == "SOL" and first.national_women == 0
    assert second.district == "RETIRO" and second.hood == "NIÑO JESÚS\t" and second.age == 0


def test_catalog_csv_is_all_text(spark, tmp_path):
    path = tmp_path / "apps.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["app", "category", "rating", "reviews", "size", "installs", "type", "price", "content_rating", "genres", "last_updated", "current_ver", "android_ver"])
        # Made-up catalogue rows, one with a comma and doubled quotes inside the name.
        w.writerow(['Photo, "Pro"', "PHOTO", "4.6", "10", "1M", "1,000,000+", "Paid", "$4.99", "Everyone", "Photo", "May 1, 2018", "1.0", "Varies with device"])
        w.writerow(["Pixel Frame Touch Wi-Fi Deluxe", "1.9", "19", "3.0M", "1,000+", "Free", "0", "Everyone", "", "February 11, 2018", "1.0.19", "4.0 and up", ""])
        w.writerow(["  Spaced", "TOOLS", "", "x", "", "n/a", "", "0", "Teen", "Tools", "", "", ""])
    raw = read_catalog_file(spark, str(path), escape='"')
    assert all(t == "string" for _, t in raw.dtypes)
    clean = {r.app: r for r in clean_catalog(raw).collect()}
    assert set(clean) == {'Photo, "Pro"', "  Spaced"}
    assert clean['Photo, "Pro"'].price == 4.99 and clean['Photo, "Pro"'].varies_by_device is True
    assert clean["  Spaced"].rating == "Unknown" and clean["  Spaced"].download_tier == "Unknown"


def test_episode_csv_types_are_inferred(spark, tmp_path):
    path = tmp_path / "episodes.csv"
    # Made-up episodes: a season 10 to sort after 9, a missing rating and a missing season.
    path.write_text("episode_id,season,imdb_rating\n1,1,7.5\n2,1,8.5\n3,10,\n4,9,6.0\n5,,7.0\n", encoding="utf-8")
    episodes = read_episode_file(spark, str(path))
    assert dict(episodes.dtypes)["season"] == "int" and dict(episodes.dtypes)["imdb_rating"] == "double"
    got = [tuple(r) for r in season_means(episodes, view="episodes_test").collect()]
    assert got == [(None, 7.0), (1, 8.0), (9, 6.0), (10, None)]


def test_zip_json_lines_inferred_and_sql_agrees(spark, tmp_path):
    path = tmp_path / "zips.json"
    # Made-up postal codes on both sides of the population threshold.
    rows = [
        {"zip": "00001-0001", "city": "A", "loc": [1.0, 2.0], "pop": 10000, "state": "WI"},
        {"zip": "00001-0002", "city": "A", "loc": [1.5, 2.5], "pop": 10001, "state": "WI"},
        {"zip": "00001-0003", "city": "B", "loc": [0.0, 0.0], "pop": 0, "state": "NY"},
    ]
    path.write_text("\n".join(json.dumps(r) for r in rows) + "\n", encoding="utf-8")
    zips = read_zip_file(spark, str(path))
    assert dict(zips.dtypes)["pop"] == "bigint" and dict(zips.dtypes)["loc"] == "array<double>"
    by_frame = sorted(tuple(r) for r in populous(zips).collect())
    by_sql = sorted(tuple(r) for r in populous_sql(zips, view="zips_test").select(*zips.columns).collect())
    assert by_frame == by_sql and [r[zips.columns.index("zip")] for r in by_frame] == ["00001-0002"]


def test_match_lines_split_on_the_literal_delimiter(spark, tmp_path):
    path = tmp_path / "matches.txt"
    # Made-up result lines: a tenth field, a colon inside a name, an empty middle field,
    # a short line, padding on the last field and an empty line.
    path.write_text(
        "1::1990-91::1::Real A::B:C::1::0::01/09/1990::652147200  \n"
        "2::1990-91::2::Real A::::2::2::08/09/1990::652752000::extra\n"
        "3::1990-91::3::Real A\n"
        "\n",
        encoding="utf-8",
    )
    rows = load_matches(read_match_file(spark, str(path))).collect()
    assert rows[0].away_team == "B:C" and rows[0].match_ts == "652147200"
    assert rows[1].away_team == "" and rows[1].match_ts == "652752000"
    assert rows[2].home_team == "Real A" and rows[2].away_team is None and rows[2].match_ts is None
    assert rows[3].match_id == "" and rows[3].season is None


def test_parquet_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.range(10), path)
    write_parquet(spark.range(3), path)
    assert read_parquet(spark, path).count() == 3


def test_partitioned_write_replaces_only_present_partitions(spark, tmp_path):
    path = str(tmp_path / "by_day")
    first = spark.createDataFrame([("a", "2025-07-01"), ("b", "2025-07-02"), ("c", "2025-07-02")], "v string, d string")
    write_partitioned(first.withColumn("d", F.to_date("d")), path, ["d"])
    late = spark.createDataFrame([("z", "2025-07-02")], "v string, d string")
    write_partitioned(late.withColumn("d", F.to_date("d")), path, ["d"])
    write_partitioned(late.withColumn("d", F.to_date("d")), path, ["d"])
    got = sorted((r.v, str(r.d)) for r in spark.read.parquet(path).collect())
    assert got == [("a", "2025-07-01"), ("z", "2025-07-02")]


def test_strict_split_fails_on_short_lines(spark):
    import pytest
    from pyspark.errors import PySparkException

    from tessera.sources import split_delimited

    # Made-up delimited lines, the second one a field short.
    lines = spark.createDataFrame([("a::b::c",), ("a::b",)], "value string")
    assert split_delimited(lines, "::", ["x", "y", "z"]).where("z IS NULL").count() == 1
    with pytest.raises(PySparkException):
        split_delimited(lines, "::", ["x", "y", "z"], strict=True).collect()


def test_partition_folders_stay_open_only_while_writing(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with open_writers(spark, 2):
        # One more than the folders, since Spark sorts once the limit is reached.
        assert int(spark.conf.get(name)) == 3
    assert spark.conf.get(name) == before
