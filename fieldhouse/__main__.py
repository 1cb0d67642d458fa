"""Run one job from the command line and show or save its result.

    python -m fieldhouse plans.models.build_and_check /path/to/tables
    python -m fieldhouse plans.betting.season_betting_summary /path/to/tables --save /path/out

The job is named by its module and function under the package; it is called with the session and
the tables folder. --save writes the result as parquet instead of showing rows.
"""

from __future__ import annotations

import argparse
import importlib

from fieldhouse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldhouse", description="Run one fieldhouse job.")
    parser.add_argument("job", help="module.function under the package, e.g. plans.models.scores_view")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master; defaults to the environment's or local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--save", default=None, help="write the result as parquet to this folder")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"fieldhouse.{module_name}"), func_name)
    spark = build_session(args.master or "local[*]")
    result = job(spark, args.tables_dir)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
