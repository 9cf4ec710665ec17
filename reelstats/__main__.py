"""Command line entry: ``python -m reelstats INPUT OUTPUT`` writes the seven reports."""

from __future__ import annotations

import sys

USAGE = """usage: python -m reelstats INPUT OUTPUT

  INPUT   folder holding the movies, ratings and tags tables (Parquet or CSV)
  OUTPUT  folder that receives question_1 ... question_7
"""


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        sys.stderr.write(USAGE)
        return 1
    from pyspark.sql import SparkSession

    from reelstats.plans.batch import write_all_reports

    spark = (SparkSession.builder.appName("reelstats-reports")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    try:
        for row in write_all_reports(spark, args[0], args[1]).collect():
            print(f"{row['report']}: {row['row_count']} rows")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
