"""Run one job from the command line.

    python -m revflow JOB EXTRACTS_FOLDER [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing what is there).  ``python -m revflow --list`` names
every job.
"""

from __future__ import annotations

import argparse
import inspect

from revflow.plans import jobs
from revflow.session import local_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revflow", description="Run one revenue-funnel job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = local_session("revflow-cli")
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
