"""Run program files: ``python -m tripleslice [--keep] program.txt [more.txt ...]``.

A program replaces an existing output folder once its own output is complete; with ``--keep`` it
refuses to.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from .plans.programs import run_program_files


def main(argv: list[str]) -> int:
    files = [a for a in argv if a != "--keep"]
    if not files:
        print("usage: python -m tripleslice [--keep] PROGRAM_FILE [PROGRAM_FILE ...]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("tripleslice").getOrCreate()
    report = run_program_files(spark, files, replace="--keep" not in argv)
    report.show(truncate=False)
    failed = report.where("status <> 'ok'").count()
    spark.stop()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
