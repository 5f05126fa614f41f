"""Run one job from the command line.

    python -m cohort_text JOB FOLDER [--out DIR] [--work DIR] [--show N]
    spark-submit --py-files cohort_text.zip -m cohort_text JOB FOLDER --out DIR

JOB is a job name (``affiliation``, ``profile_report``, ``token_reach``, ``list`` to
print them all); FOLDER holds the input tables.  With ``--out`` the result is written as
Parquet (replacing earlier output), otherwise its first rows are printed.  Jobs that keep
tables, stores or progress of their own do so in ``--work``; run with the same folder again, they
replace, extend or resume what is there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    """Job name to function of (spark, folder), for every job in the library."""
    from cohort_text.plans import jobs, learn, reports
    from cohort_text.streaming import feed

    found = {}
    for module in (jobs, reports, learn):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] \
                    and not name.startswith("_"):
                found[name] = fn
    found["decode_entities"] = found.pop("decode_entities_job")
    for name, fn in inspect.getmembers(feed, inspect.isfunction):
        if name.startswith("run_"):
            found["stream_" + name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="cohort_text", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--work", help="folder for what the job itself keeps between runs")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = SparkSession.builder.appName(f"cohort_text {args.job}").getOrCreate()
    kept_in = next((p for p in inspect.signature(registry[args.job]).parameters if p in ("work", "store_dir", "out_dir")), None)
    if args.work and not kept_in:
        parser.error(f"{args.job} keeps nothing between runs; leave out --work")
    result = registry[args.job](spark, args.folder, **({kept_in: args.work} if args.work else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
