"""Run one job from the command line.

    python -m salesledger refresh_sales_ledger /data/tables --state-dir hdfs:///ledger/state
    python -m salesledger consolidate_sales /data/tables --out hdfs:///exports/sales

Jobs are looked up by name in the ``plans`` modules. With ``--out`` the result
is written there as Parquet (the folder must not exist yet); without it the
row count is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from salesledger.session import build_session

PLAN_MODULES = (
    "conversion",
    "loading",
    "rate_feed",
    "backfill",
    "store_audits",
    "revenue",
    "archive_stats",
    "refresh",
    "streams",
    "learned",
)


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"salesledger.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--state-dir")
    parser.add_argument("--run-date", type=dt.date.fromisoformat)
    parser.add_argument("--report-dir", help="read reports from a folder of gzipped files")
    parser.add_argument("--table", help="catalog name of the published sales table to write or read")
    parser.add_argument("--out")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    for option in ("state_dir", "run_date", "report_dir", "table"):
        value = getattr(args, option)
        if value and option in params:
            kwargs[option] = value
    spark = build_session()
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())
    spark.stop()


if __name__ == "__main__":
    main()
