"""The cost model: every derived table of a delivery, declared once and built lazily.

``CostModel`` holds the landed tables and exposes each derived table as a lazy
DataFrame. Nothing runs until an action; a query that needs several derived tables
gets one plan in which Spark reuses identical exchanges. Long-running jobs can
persist or write the base tables (payroll fact, employee master, allocation fact)
and build a model from them with ``CostModel.from_base``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators import costing, discovery, facts
from ledgerline.plans.staging import input_fingerprint, stage, stage_once
from ledgerline.sources.tables import INBOX_FILES, OVERHEAD_LINES, PAYROLL_WIDE, WORKBOOK_CELLS, read_table, table_path


class CostModel:
    """Derived tables of one delivery root (all months and files at once)."""

    def __init__(self, spark: SparkSession, root: str | None = None, *, payroll_wide: DataFrame | None = None,
                 workbook_cells: DataFrame | None = None, overhead_lines: DataFrame | None = None,
                 inbox_files: DataFrame | None = None, cost_items_only: bool = True):
        self.spark = spark
        self.root = root
        self._given = {PAYROLL_WIDE: payroll_wide, WORKBOOK_CELLS: workbook_cells,
                       OVERHEAD_LINES: overhead_lines, INBOX_FILES: inbox_files}
        self._explicit = {k for k, v in self._given.items() if v is not None}
        self._base: dict[str, DataFrame] = {}
        self._fingerprint = None
        self.cost_items_only = cost_items_only

    @classmethod
    def from_base(cls, spark: SparkSession, *, payroll_fact: DataFrame, employee_master: DataFrame,
                  allocation_fact: DataFrame, root: str | None = None) -> "CostModel":
        """A model over already-built base tables (for example, ones read back after writing)."""
        model = cls(spark, root)
        model._base = {"payroll_fact": payroll_fact, "employee_master": employee_master,
                       "allocation_fact": allocation_fact}
        return model

    def _landed(self, name: str) -> DataFrame:
        df = self._given.get(name)
        if df is None:
            if self.root is None:
                raise ValueError(f"no {name} table given and no root folder to read it from")
            df = read_table(self.spark, self.root, name)
            self._given[name] = df
        return df

    def _stage(self, name: str, build) -> DataFrame:
        """Stage a derived table; over a root folder, reuse it within the session while inputs are unchanged."""
        if self.root is None or self._explicit - {INBOX_FILES}:
            return stage(build(), name)
        if self._fingerprint is None:
            paths = [table_path(self.spark, self.root, t) for t in (PAYROLL_WIDE, WORKBOOK_CELLS, OVERHEAD_LINES)]
            self._fingerprint = input_fingerprint(self.spark, paths)
        key = (self.spark.sparkContext.applicationId, self.root, self._fingerprint, self.cost_items_only, name)
        return stage_once(key, build)

    @property
    def payroll_wide(self) -> DataFrame:
        return self._landed(PAYROLL_WIDE)

    @property
    def workbook_cells(self) -> DataFrame:
        return self._landed(WORKBOOK_CELLS)

    @property
    def overhead_lines(self) -> DataFrame:
        return self._landed(OVERHEAD_LINES)

    @property
    def inbox_files(self) -> DataFrame:
        return self._landed(INBOX_FILES)

    # Payroll --------------------------------------------------------------------------------
    @cached_property
    def payroll_layout(self) -> DataFrame:
        return self._stage("payroll_layout", lambda: facts.payroll_layout(self.payroll_wide))

    @cached_property
    def payroll_fact(self) -> DataFrame:
        if "payroll_fact" in self._base:
            return self._base["payroll_fact"]
        return self._stage("payroll_fact", lambda: facts.payroll_fact(self.payroll_wide, self.payroll_layout))

    @cached_property
    def pay_items(self) -> DataFrame:
        """Classification of every distinct pay item of the payroll fact (small, staged)."""
        return self._stage("pay_items", lambda: costing.pay_item_dimension(self.payroll_fact))

    @cached_property
    def payroll_ids(self) -> DataFrame:
        """Distinct month_key and canonical employee_id of the payroll fact (blank ids left out)."""
        return (self.payroll_fact.where(F.col("employee_id") != "")
                .select("month_key", T.canonical_digits("employee_id").alias("employee_id")).distinct())

    # Workbook discovery ---------------------------------------------------------------------
    @cached_property
    def compact(self) -> DataFrame:
        """Trimmed non-blank cells of every sheet (no positions)."""
        return discovery.nonblank_cells(self.workbook_cells)

    @cached_property
    def head_cells(self) -> DataFrame:
        """Cells of the first rows of every sheet, with their row position (small, staged)."""
        return self._stage("head_cells", lambda: discovery.head_cells(
            self.compact, discovery.first_rows(self.compact)))

    @cached_property
    def candidates(self) -> DataFrame:
        return discovery.mapping_sheet_candidates(self.workbook_cells)

    @cached_property
    def headers(self) -> DataFrame:
        return self._stage("headers", lambda: discovery.detect_header_row(self.head_cells, self.candidates))

    @cached_property
    def labels(self) -> DataFrame:
        return discovery.header_labels(self.head_cells, self.headers)

    @cached_property
    def roles(self) -> DataFrame:
        return discovery.resolve_column_roles(self.labels)

    @cached_property
    def data_cells(self) -> DataFrame:
        return discovery.data_cells(self.compact, self.headers)

    @cached_property
    def inferred_ids(self) -> DataFrame:
        return discovery.infer_id_column(self.data_cells, self.headers, self.roles)

    @cached_property
    def role_columns(self) -> DataFrame:
        return self._stage("role_columns", lambda: discovery.role_columns(self.roles, self.inferred_ids))

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return discovery.sheet_rows(self.data_cells, self.role_columns)

    @cached_property
    def deduped_master(self) -> DataFrame:
        return self._stage("deduped", lambda: discovery.dedup_master_in_sheet(self.sheet_rows))

    @cached_property
    def layout_choice(self) -> DataFrame:
        return discovery.pick_sheet_by_layout(self.workbook_cells, self.head_cells)

    @cached_property
    def chosen_sheets(self) -> DataFrame:
        return self._stage("chosen_sheets", lambda: discovery.pick_sheet_by_overlap(
            self.candidates, self.role_columns, self.deduped_master, self.payroll_ids, self.layout_choice))

    @cached_property
    def merged_master(self) -> DataFrame:
        return discovery.merge_master_sheets(self.deduped_master, self.candidates, self.chosen_sheets)

    @cached_property
    def employee_master(self) -> DataFrame:
        if "employee_master" in self._base:
            return self._base["employee_master"]
        return self._stage("employee_master", lambda: self.merged_master.select(
            "month_key", "employee_id", "employee_name", "department", "cost_center", "employee_type", "front_back"))

    @cached_property
    def mapping_sheet_total(self) -> DataFrame:
        return discovery.mapping_sheet_total(self.chosen_sheets, self.labels, self.data_cells)

    # Allocation -----------------------------------------------------------------------------
    @cached_property
    def allocation_fact(self) -> DataFrame:
        if "allocation_fact" in self._base:
            return self._base["allocation_fact"]
        return self._stage("allocation_fact", lambda: facts.allocation_fact(self.overhead_lines))

    @cached_property
    def allocation_by_cost_center(self) -> DataFrame:
        """Overhead per month and cost center (small, staged); the allocation fact is read only where it is stored already."""
        stored = "allocation_fact" in self._base or "allocation_fact" in self.__dict__
        return self._stage("allocation_by_cost_center", lambda: costing.allocation_by_cost_center(
            self.allocation_fact if stored else facts.allocation_fact(self.overhead_lines)))

    # Costing --------------------------------------------------------------------------------
    @cached_property
    def payroll_with_mapping(self) -> DataFrame:
        return self._stage("payroll_with_mapping",
                           lambda: costing.payroll_with_mapping(self.payroll_fact, self.employee_master))

    @cached_property
    def cost_rows(self) -> DataFrame:
        return costing.cost_rows(self.payroll_with_mapping, self.pay_items)

    @cached_property
    def employee_direct_cost(self) -> DataFrame:
        if not self.cost_items_only:
            every = self.pay_items.withColumn("is_cost", F.lit(True))
            return costing.employee_direct_cost(self.payroll_with_mapping, every)
        return costing.employee_direct_cost(self.payroll_with_mapping, self.pay_items)

    @cached_property
    def employee_overhead_pool(self) -> DataFrame:
        return costing.employee_overhead_pool(self.employee_direct_cost, self.allocation_by_cost_center)

    @cached_property
    def employee_cost_summary(self) -> DataFrame:
        return self._stage("employee_cost_summary",
                           lambda: costing.employee_cost_summary(self.employee_overhead_pool))

    @cached_property
    def cost_center_summary(self) -> DataFrame:
        """Cost centers of each month with departments, headcount, salary, overhead and item totals."""
        from ledgerline.operators import summaries
        return self._stage("cost_center_summary", lambda: summaries.cost_center_summary(
            self.cost_rows, self.employee_cost_summary, self.payroll_with_mapping, self.allocation_by_cost_center))
