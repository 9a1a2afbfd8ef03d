"""Run one job from the command line.

    python -m tessera logs not_found_job /data/logs --output /data/reports/not_found
    python -m tessera census hood_totals_job /data/census --show 20

The job is a function ``(spark, folder) -> DataFrame`` of a module in ``tessera.plans``,
``tessera.streaming`` or ``tessera.plans.models``; its result is written as Parquet
(replacing earlier output) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session

MODULES = {
    "logs": "tessera.plans.logs",
    "referrals": "tessera.plans.referrals",
    "census": "tessera.plans.census",
    "navigation": "tessera.plans.navigation",
    "editions": "tessera.plans.editions",
    "history": "tessera.plans.history",
    "apps": "tessera.plans.apps",
    "search": "tessera.plans.search",
    "matches": "tessera.plans.matches",
    "episodes": "tessera.plans.episodes",
    "zips": "tessera.plans.zips",
    "people": "tessera.plans.people",
    "models": "tessera.plans.models",
    "stream": "tessera.streaming.logs",
    "alerts": "tessera.streaming.alerts",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description="Run a tessera job over a folder of tables.")
    parser.add_argument("module", choices=sorted(MODULES))
    parser.add_argument("job", help="a function (spark, folder) -> DataFrame of the module, e.g. not_found_job")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet, replacing earlier output")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    job = getattr(importlib.import_module(MODULES[args.module]), args.job)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
