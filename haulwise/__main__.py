"""Command line: ``python -m haulwise <job> <source_dir> [--show N] [--out DIR]``.

Runs one named job over a folder of landing tables, then shows its first
rows or writes its result as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from haulwise.plans.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and show or write its result."""
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="haulwise")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"haulwise-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
