"""Where jobs write, and how a new version of an input is told apart from the old one."""

from __future__ import annotations

import os

from tessera.session import checkpoint_root, path_exists, table_path
from tessera.sources.stored import file_signature


def test_outputs_of_same_named_folders_stay_apart(spark, tmp_path):
    a = table_path(spark, str(tmp_path / "one" / "data"), "t")
    b = table_path(spark, str(tmp_path / "two" / "data"), "t")
    assert a != b and a.startswith(checkpoint_root(spark)) and "/data-" in a
    assert table_path(spark, str(tmp_path / "one" / "data") + "/", "t") == a


def test_file_signature_changes_with_the_file(spark, tmp_path):
    path = tmp_path / "input.txt"
    path.write_text("first version\n")
    before = file_signature(spark, str(path))
    path.write_text("second, longer version\n")
    os.utime(path, (1_000_000, 1_000_000))
    assert file_signature(spark, str(path)) != before
    assert path_exists(spark, str(path)) and not path_exists(spark, str(tmp_path / "missing"))
