"""Run one lake job from the command line.

    python -m txnlake JOB INPUT_FOLDER [--lake PATH] [--out PATH] [--show N]

JOB is a job name such as ``batch_star_refresh`` or ``fraud_by_category``;
INPUT_FOLDER holds the input tables as ``<name>.parquet``. The result is
written as Parquet to ``--out`` when given, otherwise its first rows are shown.
With ``--lake``, jobs that build or feed a lake go on with the one in that folder:
a refresh replaces its batch tables and streams resume where they stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from txnlake.plans import (batch, events, lake, merge, publish, quality, reports, scoring, sketches,
                           streams)
from txnlake.plans.layout import LAKE_SETTING

_MODULES = [reports, quality, sketches, batch, events, merge, streams, publish, scoring, lake]


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m txnlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("input_folder")
    parser.add_argument("--lake", help="folder of the lasting lake to work on")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"txnlake-{args.job}").getOrCreate()
    if args.lake:
        spark.conf.set(LAKE_SETTING, args.lake)
    result = find_job(args.job)(spark, args.input_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
