"""Run one job from the command line.

    python -m chargeline JOB TABLES_DIR [--show N] [--out PATH] [--format parquet]

JOB is a job name such as ``layered_refresh`` or ``top_makes_in_top_cities``; TABLES_DIR is the
folder holding the landed export tables.  The result is shown, or written to PATH.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = (
    "chargeline.plans.pipeline", "chargeline.plans.dashboard", "chargeline.plans.history",
    "chargeline.plans.current", "chargeline.plans.archive", "chargeline.plans.models",
    "chargeline.plans.serving", "chargeline.plans.notices", "chargeline.plans.outlook",
    "chargeline.plans.drift", "chargeline.plans.repair", "chargeline.plans.patterns",
    "chargeline.plans.periods", "chargeline.plans.release", "chargeline.streaming.documents",
    "chargeline.streaming.notices",
)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m chargeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example layered_refresh or top_makes_in_top_cities")
    parser.add_argument("tables_dir", help="folder holding the landed export tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="format of --out")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"chargeline {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
