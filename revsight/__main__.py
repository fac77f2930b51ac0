"""Run a named job from the command line and write its result.

    python -m revsight --list
    python -m revsight JOB --tables FOLDER --out PATH [--format parquet|json|csv]
    python -m revsight JOB --tables FOLDER --show 20

Jobs are the public functions of ``revsight.plans`` modules whose first two
parameters are the session and the folder of tables.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys


def discover_jobs() -> dict:
    import revsight.plans as plans
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"revsight.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="revsight", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error("give a known job and --tables")
    from revsight.session import build_session
    spark = build_session(app_name=f"revsight-{args.job}")
    result = jobs[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=80)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from revsight.sources.sinks import write_csv
            write_csv(result, args.out)
        else:
            getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
