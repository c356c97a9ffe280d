"""Run one job from the command line and store its result as a new Parquet version.

    python -m scorewright JOB DATA_DIR OUT_DIR [--as-of DATE]

``JOB`` is any function of :mod:`scorewright.plans.jobs`; ``DATA_DIR`` holds the bank
tables; the result is written to a new version folder under ``OUT_DIR`` and marked
complete. ``--as-of`` (such as 1997-06-30) goes to jobs that look at the bank as of a day.
The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from scorewright.plans import jobs
from scorewright.session import build_session, mark_published, publish_root


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="scorewright", description="Run a scorecard job.")
    parser.add_argument("job", help="job name, for example build_loan_features")
    parser.add_argument("data_dir", help="folder holding the bank tables as Parquet")
    parser.add_argument("out_dir", help="folder under which the result is published")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="day as of which the job looks at the bank")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job}")
    if args.as_of and "as_of" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} has no as-of date")
    spark = build_session()
    version = publish_root(spark, args.out_dir)
    options = {"as_of": args.as_of} if args.as_of else {}
    job(spark, args.data_dir, **options).write.mode("errorifexists").parquet(os.path.join(version, args.job))
    mark_published(spark, version)
    print(version)
    return version


if __name__ == "__main__":
    main()
