"""Run one ready-made job over a folder of tables.

    python -m tallyframe list
    python -m tallyframe crime_pair_report /data/tables --out /data/out/pair_report
    python -m tallyframe count_by_one /data/tables --show 20

The folder holds ``extract_lines.parquet``, ``crime_reports.parquet`` and
``count_requests.parquet``. The result is written as Parquet with ``--out``
(replacing what is there) or printed with ``--show``. The session comes from
``spark-submit`` or the defaults of the installation; jobs that write
intermediate tables need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from tallyframe import analyses, jobs


def available() -> dict:
    return {name[: -len("_job")]: fn for name, fn in (vars(jobs) | vars(analyses)).items() if name.endswith("_job") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    found = available()
    if args.job == "list":
        for name in sorted(found):
            print(f"{name}: {(found[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not args.tables:
        parser.error(f"unknown job {args.job!r} or no tables folder; try 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyframe-{args.job}").getOrCreate()
    result = found[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
