"""Command line: run the five-stage job, or one query, on a Spark cluster or locally.

    spark-submit -m cohortqc run --tables /path/to/tables --out /path/to/output
    python -m cohortqc run --input-root /data/cohorts/input --out /path/to/output
    python -m cohortqc query cohort_het_counts --tables /path/to/tables --out /path/to/result

``--tables`` is a folder of the input tables as Parquet; ``--input-root`` a real
folder of cohort subfolders. The session comes from the environment
(``spark-submit`` or ``SparkSession.builder.getOrCreate()``); the checkpoint
folder is read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortqc import queries
from cohortqc.plans import folders, pipeline
from cohortqc.sources.tables import load_tables


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohortqc")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run verify, filter, merge, export and report")
    src = run.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder of input tables (<name>.parquet)")
    src.add_argument("--input-root", help="folder of Cohort_* subfolders with metadata.tsv and *.gz")
    run.add_argument("--out", required=True, help="folder for runs; each gets a subfolder")
    one = sub.add_parser("query", help="run one query and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cohortqc").getOrCreate()
    if args.command == "run":
        t = load_tables(spark, args.tables) if args.tables else folders.stored_input(spark, args.input_root)
        print(pipeline.run(spark, t, args.out))
    else:
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
