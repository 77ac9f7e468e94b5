"""Run one job on a folder of input tables from the command line.

    spark-submit --py-files registrum.zip registrum/cli.py registry_run /data/registry /data/out/run

The session comes from spark-submit (cluster, shared ``spark.checkpoint.dir``,
time zone). The job's result is written as Parquet to the output path, which must
not exist yet; without an output path the first rows are shown instead. A job that
keeps its progress resumes when ``--progress`` names the folder of the stopped attempt.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from registrum import queries


def jobs() -> dict:
    """The jobs of :mod:`registrum.queries`, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="registrum", description="Run one registrum job on a folder of tables.")
    parser.add_argument("job", choices=sorted(known), help="job name")
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--progress", help="folder where a run, a replay or a stream keeps its progress; name it again to resume")
    args = parser.parse_args(argv)
    resumable = "root" in inspect.signature(known[args.job]).parameters
    if args.progress and not resumable:
        parser.error(f"{args.job} keeps no progress")
    session = spark or SparkSession.builder.appName(f"registrum {args.job}").getOrCreate()
    result = known[args.job](session, args.folder, **({"root": args.progress} if args.progress else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
