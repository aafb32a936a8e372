"""Run a named job over a table folder from the command line.

    python -m faultline backlog_report --tables /data/tables --out /data/out/backlog \\
        --param as_of="2026-03-20 12:00:30"
    python -m faultline --list

Without ``--out`` the first rows are printed.  ``--param`` values are passed
as text, or as integers where the job's parameter is one; codes keep their zeros.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from faultline.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def job_params(job: str, texts: list[str]) -> dict[str, object]:
    """``name=value`` texts as the types that the job declares."""
    declared = inspect.signature(getattr(jobs, job)).parameters
    params = dict(t.split("=", 1) for t in texts)
    whole = {k for k, p in declared.items() if type(p.default) is int or "int" in str(p.annotation)}
    return {k: int(v) if k in whole else v for k, v in params.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faultline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here (replacing it)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job from --list and --tables")
    from faultline.session import build_session
    from faultline.sources.sinks import replace_snapshot

    spark = build_session(app=f"faultline-{args.job}", master=args.master)
    df = getattr(jobs, args.job)(spark, args.tables, **job_params(args.job, args.param))
    if args.out:
        replace_snapshot(df, args.out, args.format)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
