"""Run one job over a landing folder: ``python -m ingestguard JOB TABLES_DIR [--out PATH]``.

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet.  ``--set NAME=VALUE`` changes an option of the job, such
as its threshold, topic or run folder.  ``--fail`` makes a report with
``passed = false`` fail the run.  ``python -m ingestguard --list`` names every
job with its options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ingestguard.jobs.registry import Job, all_jobs
from ingestguard.plans.checks import LoadCheckFailed, assert_passed


def job_options(job: Job) -> dict[str, inspect.Parameter]:
    """What a job takes besides the session and the tables folder."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_options(job: Job, given: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as arguments of the job, each of its parameter's type."""
    known, found = job_options(job), {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{text!r} is not one of this job's options ({', '.join(known) or 'it has none'})")
        kind = known[name].annotation
        if kind == "bool" and value not in ("true", "false"):
            raise ValueError(f"{name} must be true or false")
        found[name] = value == "true" if kind == "bool" else int(value) if kind == "int" else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ingestguard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the whole result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--fail", action="store_true", help="fail when a report has passed = false")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options", help="an option of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list:
        print("\n".join(" ".join([name, *(f"[{o}]" for o in job_options(job))]) for name, job in jobs.items()))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"give a job ({', '.join(jobs)}) and a tables folder")
    try:
        options = parse_options(jobs[args.job], args.options)
    except ValueError as err:
        parser.error(str(err))
    spark = SparkSession.builder.appName(f"ingestguard-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **options)
    if args.fail and "passed" in result.columns:
        try:
            assert_passed(result)
        except LoadCheckFailed as err:
            print(err, file=sys.stderr)
            return 1
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
