"""Sinks: CSV exports with a byte-order mark, and named report datasets.

All writers split output by month with Spark's dynamic partition overwrite, so a
rerun into the same folder replaces exactly the months it writes and leaves other months
alone. Each writer returns what this run wrote, read back from storage, so the returned counts
describe the files rather than the plan that produced them. Jobs write every run to a
folder of its own and publish it when it is complete (see ``plans.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.operators.reports import labelled_accounting_report, labelled_marketing_report
from ledgerline.plans.staging import stage

BOM = "\ufeff"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Write ``df`` split by ``partition_by``, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(*partition_by).format(fmt).save(path))


def _bom_header(df: DataFrame, keep: list[str]) -> DataFrame:
    """Prefix the first exported label with a byte-order mark (so spreadsheet tools read UTF-8)."""
    cols = [c for c in df.columns if c not in keep]
    first, rest = cols[0], cols[1:]
    return df.select(F.col(first).alias(BOM + first), *rest, *keep)


# Empty strings are written quoted ("") and nulls as empty fields, so the two stay apart.
CSV_OPTIONS = dict(header="true", encoding="UTF-8", ignoreLeadingWhiteSpace="false",
                   ignoreTrailingWhiteSpace="false")
# Reading back: no text stands for null, so "" reads as '' and an empty field as null.
# Names may hold line breaks, so a row can be longer than a line.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", multiLine="true")


def write_csv_by_month(df: DataFrame, path: str, split: str = "month_key") -> None:
    """CSV with header and byte-order mark, one folder per month."""
    write_partitioned(_bom_header(df, [split]), path, [split], fmt="csv", **CSV_OPTIONS)


def _count_written(spark: SparkSession, path: str, split: str, schema: str, fmt: str = "csv") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).schema(schema)
    return reader.load(path).groupBy(split).agg(F.count("*").alias("row_count"))


def summary_csv_sink(spark: SparkSession, by_employee: DataFrame, by_cost_center: DataFrame,
                     out_dir: str) -> DataFrame:
    """Write the payroll-by-employee and allocation-by-cost-center summaries as monthly CSV folders.

    Returns one row per (dataset, month_key) written with its number of data rows.
    """
    out = None
    for name, df in (("summary_payroll_by_employee", by_employee),
                     ("summary_allocation_by_cost_center", by_cost_center)):
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv_by_month(df, path)
        cols = [c for c in df.columns if c != "month_key"]
        schema = ", ".join([f"`{BOM + cols[0]}` string"] + [f"`{c}` string" for c in cols[1:]]
                           + ["month_key string"])
        counted = _count_written(spark, path, "month_key", schema).join(
            df.select("month_key").distinct(), "month_key", "left_semi").select(
            F.lit(name).alias("dataset"), "month_key", "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


SALARY_DIFF_EXPORT = ["employee_id", "employee_name", "cost_center", "department", "current_salary",
                      "previous_salary", "difference", "change_type"]


def salary_diff_csv_sink(spark: SparkSession, diff: DataFrame, out_dir: str) -> DataFrame:
    """One labelled CSV per compared month, named ``salary_diff_<M>_vs_<P>.csv``.

    A month's differences are bounded by its head count, so each month is written by one
    task in display order (largest absolute change first, then id). The differences are stored
    once, because both the files and the list of their months are made from them.
    """
    named = stage(diff.withColumn("file_name", F.concat(F.lit("salary_diff_"), F.col("month_key"), F.lit("_vs_"),
                                                        T.previous_month("month_key"), F.lit(".csv"))), "salary_diff")
    labelled = named.select("file_name", *[F.col(c).alias(config.THAI_LABELS[c]) for c in SALARY_DIFF_EXPORT],
                            F.abs(F.col("difference")).alias("_abs"), F.col("employee_id").alias("_id"))
    ordered = (labelled.repartition("file_name")
               .sortWithinPartitions("file_name", F.desc("_abs"), "_id").drop("_abs", "_id"))
    path = f"{out_dir.rstrip('/')}/salary_diff"
    write_partitioned(_bom_header(ordered, ["file_name"]), path, ["file_name"], fmt="csv", **CSV_OPTIONS)
    labels = [config.THAI_LABELS[c] for c in SALARY_DIFF_EXPORT]
    schema = ", ".join([f"`{BOM + labels[0]}` string"] + [f"`{c}` string" for c in labels[1:]]
                       + ["file_name string"])
    counted = _count_written(spark, path, "file_name", schema)
    months = named.select("month_key", "file_name").distinct()
    return months.join(counted, "file_name").select("month_key", "file_name", "row_count")


def report_dataset_names(month_key) -> tuple:
    suffix = T.month_suffix(month_key)
    return (F.concat(F.lit("Allocate MKT "), suffix),
            F.concat(F.lit("Allocate salary "), suffix, F.lit(" for Accounting")))


def report_sink(spark: SparkSession, marketing: DataFrame, accounting: DataFrame, out_dir: str,
                company_name: str) -> DataFrame:
    """Publish both monthly reports, under their layout's labels, with title, company and period columns.

    Returns one row per dataset written: month_key, dataset, period_text, row_count.
    """
    mkt_name, acc_name = report_dataset_names(F.col("month_key"))
    out = None
    for folder, df, name in (("marketing", labelled_marketing_report(marketing), mkt_name),
                             ("accounting", labelled_accounting_report(accounting), acc_name)):
        tagged = df.select("*", name.alias("title"), F.lit(company_name).alias("company_name"),
                           T.period_text("month_key").alias("period_text"), name.alias("dataset"))
        path = f"{out_dir.rstrip('/')}/{folder}"
        write_partitioned(tagged, path, ["dataset"])
        written = spark.read.parquet(path).groupBy("dataset", "month_key", "period_text").agg(
            F.count("*").alias("row_count"))
        months = df.select("month_key").distinct().select("month_key", name.alias("dataset"))
        counted = written.join(months, ["dataset", "month_key"], "left_semi").select(
            "month_key", "dataset", "period_text", "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out

