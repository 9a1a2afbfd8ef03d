"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

from support import data_root
from tessera.__main__ import main


def test_cli_writes_a_report(spark, tmp_path):
    out = str(tmp_path / "report")
    main(["zips", "top_states_job", os.path.join(data_root(), "sf0.01"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 5 and rows[0]["population"] >= rows[-1]["population"]
