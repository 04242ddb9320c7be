"""Command line: run a job or query over a delivery root.

    python -m ledgerline <name> <root> [--out FOLDER] [--company NAME] [--show N]
    spark-submit ledgerline/__main__.py <name> <root> ...   (with the package on the Python path)

``<name>`` is a job (payroll_ingest, mapping_ingest, allocation_ingest,
allocation_redelivery_upsert, monthly_cost_close, month_end_reconciliation,
report_publish, summary_csv_sink, salary_diff_csv_sink, report_sink, inbox_manifest)
or any query of ``ledgerline.queries``. Queries are written to ``--out`` as Parquet
split by month when they have a month column, or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline import queries
from ledgerline.plans import jobs

JOBS = {
    "payroll_ingest": jobs.payroll_ingest_job,
    "mapping_ingest": jobs.mapping_ingest_job,
    "allocation_ingest": jobs.allocation_ingest_job,
    "allocation_redelivery_upsert": jobs.allocation_redelivery_upsert_job,
    "monthly_cost_close": jobs.monthly_cost_close_job,
    "month_end_reconciliation": jobs.month_end_reconciliation_job,
    "summary_csv_sink": jobs.summary_csv_sink_job,
    "salary_diff_csv_sink": jobs.salary_diff_csv_sink_job,
    "inbox_manifest": jobs.inbox_manifest_job,
}
COMPANY_JOBS = {"report_publish": jobs.report_publish_job, "report_sink": jobs.report_sink_job}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("name")
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--out", help="write a query's result here (Parquet)")
    parser.add_argument("--company", default=jobs.DEFAULT_COMPANY, help="company name on published reports")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerline {args.name}").getOrCreate()
    if args.name in JOBS:
        result = JOBS[args.name](spark, args.root)
    elif args.name in COMPANY_JOBS:
        result = COMPANY_JOBS[args.name](spark, args.root, args.company)
    elif hasattr(queries, args.name) and not args.name.startswith("_"):
        result = getattr(queries, args.name)(spark, args.root)
        if args.out:
            writer = result.write.mode("overwrite")
            if "month_key" in result.columns:
                writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("month_key")
            writer.parquet(args.out)
    else:
        parser.error(f"unknown job or query: {args.name}")
        return 2
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
