"""Command line: list the jobs and reports, or run one over a folder of topic tables.

    python -m streamloom list
    python -m streamloom run weather_by_city_day /data/topics --out /data/reports/weather_by_city_day
    python -m streamloom run weather_topic_to_tables /data/topics --master local[8] --checkpoint-dir /shared/ck

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamloom.plans import archive, fetches, files, models, retail, streams, weather

MODULES = (streams, weather, retail, files, fetches, archive, models)


def jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding the topic tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and job tables")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.name not in registry:
        print(f"unknown job {args.name!r}; see 'python -m streamloom list'", file=sys.stderr)
        return 2
    from streamloom.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master or "local[*]", f"streamloom-{args.name}", **conf)
    result = registry[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
