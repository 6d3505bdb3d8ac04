"""Command line: ``python -m tillroll daily --register R --sales S --customer-out C --product-out P``."""

from __future__ import annotations

import argparse

from tillroll.plans import daily_job
from tillroll.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="build and write both daily reports")
    daily.add_argument("--register", required=True, help="folder or file of register CSV")
    daily.add_argument("--sales", required=True, help="folder or file of fixed-width sales text")
    daily.add_argument("--customer-out", required=True)
    daily.add_argument("--product-out", required=True)
    daily.add_argument("--reconciliation-out")
    daily.add_argument("--format", default="csv", choices=["csv", "parquet"])
    daily.add_argument("--overwrite", default="all", choices=["all", "partitions"])
    daily.add_argument("--narrow-labels", action="store_true",
                       help="label only registered NULL names; unmatched sales keep a NULL name")
    daily.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    daily_job.run(spark, args.register, args.sales, args.customer_out, args.product_out,
                  fmt=args.format, overwrite=args.overwrite, label_unmatched=not args.narrow_labels,
                  reconciliation_out=args.reconciliation_out)


if __name__ == "__main__":
    main()
