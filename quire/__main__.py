"""Run a corpus job from the command line (``spark-submit`` or ``python -m``).

    python -m quire MostCommonWordsJob --data /path/to/tables --out out/ --tmp tmp/ --n 5

``--data`` is the folder holding the Parquet tables (``script_lines`` and
friends); ``--files`` takes a folder tree of text files instead. The job's report is published under ``<out><job>/<run id>/``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from quire.functions.text import DEFAULT_GLOB
from quire.plans.jobs import COUNTERS_JOB, RANKED_JOBS, run_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quire", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*RANKED_JOBS, COUNTERS_JOB])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding the corpus tables")
    source.add_argument("--files", help="folder tree of text files, in place of tables")
    parser.add_argument("--out", default="out/", help="output prefix")
    parser.add_argument("--tmp", default="tmp/", help="staging prefix")
    parser.add_argument("--n", type=int, default=5, help="number of result rows")
    parser.add_argument("--glob", default=DEFAULT_GLOB, help="corpus glob over file paths")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    for path in run_job(
        spark, args.data or args.files, args.job, args.out, args.tmp, args.n, args.glob, from_files=bool(args.files)
    ):
        logging.info("wrote %s", path)


if __name__ == "__main__":
    main()
