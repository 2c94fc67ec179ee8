"""Run one job from the command line and write its result as Parquet.

    python -m ledgerops revenue_reconciliation \\
        /data/extracts/2026-02-10 /data/marts/revenue_reconciliation/2026-02-10 --master local[8]

On a cluster, ship the package with ``spark-submit --py-files ledgerops.zip``
and a driver file that calls ``main([...])``. The output folder must not
exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerops import jobs
from ledgerops.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "layers")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerops", description="Run a ledgerops job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir", help="folder holding <name>.parquet extracts")
    parser.add_argument("output_dir", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--target", default=None,
                        help="where a job that stores tables keeps them, to be replaced or continued by the next run")
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerops-{args.job}", master=args.master)
    job = getattr(jobs, args.job)
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores no tables, so it takes no --target")
    result = job(spark, args.tables_dir, **({"target": args.target} if args.target else {}))
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
