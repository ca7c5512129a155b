"""Run one job from the command line.

    python -m lotline analysis.price_by_make /data/listings
    python -m lotline silver.build_silver /data/listings --master local[8]
    python -m lotline predictions.error_by_make /data/listings --out /data/reports/error_by_make

The job is ``<plan module>.<function>`` from ``lotline.plans``; its result is
shown (first rows) or, with ``--out``, written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from lotline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lotline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plan module and function, e.g. analysis.price_by_make")
    parser.add_argument("data_dir", help="folder holding vehicle_listings.parquet and the other tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lotline.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
