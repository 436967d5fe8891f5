"""Run one job from the command line.

    python -m starmart JOB SOURCE_DIR [--output PATH] [--show N]
    spark-submit --py-files starmart.zip starmart/__main__.py JOB SOURCE_DIR [--output PATH]

JOB is any function of ``starmart.plans.jobs`` or ``starmart.streaming.arrivals``
taking ``(spark, source_dir)``. With ``--output`` the result is stored as
Parquet (refusing an existing folder); otherwise ``--show`` rows are printed.
The session comes from the environment (``spark-submit`` settings, or a local
session when run with plain Python).
"""

from __future__ import annotations

import argparse
import inspect
import sys


def available_jobs() -> dict:
    from starmart.plans import jobs
    from starmart.streaming import arrivals

    out = {}
    for module in (jobs, arrivals):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    for helper in ("arrivals", "fact", "dimension"):
        out.pop(helper, None)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--output", help="store the result as Parquet in this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; use 'list' to see jobs")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
