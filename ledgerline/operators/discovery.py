"""Layout discovery over the long ``cells`` table of allocation workbooks.

Each workbook sheet has its own layout: a title row may sit above the header,
labels are English or Thai, and the id column may have no recognisable label.
Instead of looping over sheets on the driver, every step here is a grouping or a
join over the cells of all workbooks at once. Per-sheet work is bounded by a
sheet's size (rows and columns, not cells), never by the size of the delivery.

Cells: ``source_file, month_key, sheet_name, sheet_idx, row_idx, col_idx, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.functions.matching import first_keyword_rank
from ledgerline.plans.staging import stage

SHEET = ["source_file", "sheet_idx"]
WORKBOOK = ["source_file", "month_key"]


def nonblank_cells(cells: DataFrame) -> DataFrame:
    """Cells whose trimmed value is not blank, trimmed."""
    return (cells.select("source_file", "month_key", "sheet_name", "sheet_idx", "row_idx", "col_idx",
                         T.strip("value").alias("value"))
            .where(F.col("value") != ""))


def compact_sheet(cells: DataFrame) -> DataFrame:
    """Non-blank cells, trimmed, with dense 0-based row and column positions per sheet.

    Positions are ranked over the distinct rows and columns of a sheet (bounded by the
    spreadsheet's row and column limits), then joined back to the cells.
    """
    kept = nonblank_cells(cells)
    rows = (kept.select(*SHEET, "row_idx").distinct()
            .withColumn("row_pos", (F.dense_rank().over(Window.partitionBy(*SHEET).orderBy("row_idx")) - 1)
                        .cast("bigint")))
    cols = (kept.select(*SHEET, "col_idx").distinct()
            .withColumn("col_pos", (F.dense_rank().over(Window.partitionBy(*SHEET).orderBy("col_idx")) - 1)
                        .cast("int")))
    return kept.join(rows, [*SHEET, "row_idx"]).join(cols, [*SHEET, "col_idx"])


def first_rows(kept: DataFrame, n: int = config.HEADER_SCAN_ROWS + 1) -> DataFrame:
    """The first ``n`` non-blank rows of every sheet with their 0-based position.

    Only these rows matter for header detection and layout scoring. The row-number filter
    runs as a group limit before the shuffle, so at most ``n`` rows per sheet and partition move.
    """
    rows = kept.select(*SHEET, "row_idx").distinct()
    pos = F.row_number().over(Window.partitionBy(*SHEET).orderBy("row_idx"))
    return rows.withColumn("row_pos", pos).where(F.col("row_pos") <= n).select(
        *SHEET, "row_idx", (F.col("row_pos") - 1).cast("bigint").alias("row_pos"))


def head_cells(kept: DataFrame, heads: DataFrame) -> DataFrame:
    """Cells of the first rows of every sheet, with row_pos.

    The first rows are stored as one short list per sheet. With the size of that table known, Spark sends it to
    the cells, which then stay where they are.
    """
    lists = stage(heads.groupBy(*SHEET).agg(F.array_sort(F.collect_list("row_idx")).alias("head_rows")), "head_rows")
    found = kept.join(lists, SHEET).withColumn("row_pos", F.array_position("head_rows", F.col("row_idx")) - 1)
    return found.where(F.col("row_pos") >= 0).drop("head_rows")


def workbook_sheets(cells: DataFrame) -> DataFrame:
    """One row per sheet of every workbook: source_file, month_key, sheet_idx, sheet_name."""
    return cells.select("source_file", "month_key", "sheet_idx", "sheet_name").distinct()


def mapping_sheet_candidates(cells: DataFrame) -> DataFrame:
    """Candidate mapping sheets per workbook, hinted sheet first; all sheets when none is named like one.

    A candidate is named ``M-YY`` in the Thai Buddhist year of the workbook's month.
    """
    sheets = workbook_sheets(cells)
    yy = T.buddhist_year_suffix("month_key")
    pattern = F.concat(F.lit(r"(?U)^\s*\d{1,2}\s*-\s*"), yy, F.lit(r"\s*$"))
    sheets = sheets.withColumn("is_named", F.rlike(F.col("sheet_name"), pattern))
    w = Window.partitionBy(*WORKBOOK)
    sheets = sheets.withColumn("fallback", ~F.max(F.col("is_named").cast("int")).over(w).cast("boolean"))
    cand = sheets.where(F.col("is_named") | F.col("fallback"))
    is_hint = T.strip("sheet_name") == T.sheet_hint("month_key")
    rank = F.row_number().over(Window.partitionBy(*WORKBOOK).orderBy((~is_hint).cast("int"), "sheet_idx"))
    return cand.select("source_file", "month_key", "sheet_idx", "sheet_name",
                       rank.cast("int").alias("candidate_rank"), "fallback")


def _id_hit(low):
    return T.contains_any(low, config.HEADER_ID_KEYWORDS)


def detect_header_row(compact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Header row of each candidate sheet.

    The first row stays the header (score null) when a cell is exactly ``Code`` or holds
    an id keyword. Otherwise the best of the next 20 rows is promoted if it scores at least 3
    (id keyword 3, name 1, department 1, cost center 1); else the first row stays.
    """
    cells = compact.join(candidates.select(*SHEET), SHEET, "left_semi").where(
        F.col("row_pos") <= config.HEADER_SCAN_ROWS)
    low = F.lower(F.col("value"))
    flagged = cells.select(
        *SHEET, "row_idx", "row_pos",
        ((F.col("value") == config.PAYROLL_ID_EXACT) | _id_hit(low)).alias("first_row_id"),
        _id_hit(low).alias("id_hit"),
        T.contains_any(low, config.HEADER_NAME_KEYWORDS).alias("name_hit"),
        T.contains_any(low, config.HEADER_DEPARTMENT_KEYWORDS).alias("dept_hit"),
        (T.contains_any(low, config.HEADER_COST_CENTER_KEYWORDS)
         | (low == config.HEADER_COST_CENTER_EXACT)).alias("cc_hit"),
    )
    per_row = flagged.groupBy(*SHEET, "row_idx", "row_pos").agg(
        F.max(F.col("first_row_id").cast("int")).alias("first_row_id"),
        (F.max(F.col("id_hit").cast("int")) * 3 + F.max(F.col("name_hit").cast("int"))
         + F.max(F.col("dept_hit").cast("int")) + F.max(F.col("cc_hit").cast("int"))).alias("score"),
    )
    is_first = F.col("row_pos") == 0
    per_sheet = per_row.groupBy(*SHEET).agg(
        F.min(F.when(is_first, F.col("row_idx"))).alias("first_row_idx"),
        F.max(F.when(is_first, F.col("first_row_id"))).alias("first_row_id"),
        F.min(F.when(~is_first, F.struct((-F.col("score")).alias("neg"), F.col("row_pos"),
                                         F.col("row_idx")))).alias("best"),
    )
    promoted = (F.coalesce(F.col("first_row_id"), F.lit(0)) == 0) & (-F.col("best.neg") >= config.HEADER_MIN_SCORE)
    return per_sheet.select(
        *SHEET,
        F.when(promoted, F.col("best.row_idx")).otherwise(F.col("first_row_idx")).cast("bigint")
        .alias("header_row_idx"),
        F.when(promoted, -F.col("best.neg")).cast("int").alias("score"),
    )


def header_labels(compact: DataFrame, headers: DataFrame) -> DataFrame:
    """Header cells of each sheet: source_file, sheet_idx, col_idx, label."""
    h = headers.select(*SHEET, F.col("header_row_idx").alias("row_idx"))
    return compact.join(h, [*SHEET, "row_idx"]).select(*SHEET, "col_idx", F.col("value").alias("label"))


def resolve_column_roles(labels: DataFrame) -> DataFrame:
    """Master role columns per sheet: the first keyword in list order wins, then the leftmost column.

    The id role is won first by a label exactly ``Code``. One column may take several roles.
    """
    label = F.col("label")
    ranked = []
    for role in config.MASTER_ROLES:
        rank = first_keyword_rank(label, config.MASTER_ROLE_KEYWORDS[role])
        if role == "id":
            rank = F.when(label == config.MASTER_ID_EXACT, F.lit(0)).otherwise(rank)
        ranked.append(F.struct(F.lit(role).alias("role"), rank.alias("kw_rank")))
    exploded = labels.select(*SHEET, "col_idx", "label", F.explode(F.array(*ranked)).alias("r")).where(
        F.col("r.kw_rank").isNotNull())
    best = exploded.groupBy(*SHEET, F.col("r.role").alias("role")).agg(
        F.min(F.struct(F.col("r.kw_rank").alias("kw_rank"), "col_idx", "label")).alias("b"))
    return best.select(*SHEET, "role", F.col("b.col_idx").alias("col_idx"), F.col("b.label").alias("label"))


def data_cells(compact: DataFrame, headers: DataFrame) -> DataFrame:
    """Cells below the header row of each sheet."""
    h = headers.select(*SHEET, "header_row_idx")
    return compact.join(h, SHEET).where(F.col("row_idx") > F.col("header_row_idx")).drop("header_row_idx")


def infer_id_column(data: DataFrame, headers: DataFrame, roles: DataFrame) -> DataFrame:
    """For sheets without an id role, the column whose values look most like employee codes.

    score = 0.6 x distinct ratio + 0.4 x share matching ``^[A-Za-z0-9\\-_]+$``; the best,
    leftmost on ties, is used when it reaches 0.55, else col_idx is null.
    """
    no_id = headers.select(*SHEET).join(roles.where(F.col("role") == "id").select(*SHEET), SHEET, "left_anti")
    vals = data.join(no_id, SHEET, "left_semi")
    per_col = vals.groupBy(*SHEET, "col_idx").agg(
        F.count("*").alias("n"),
        F.count_distinct("value").alias("d"),
        F.sum(F.col("value").rlike(config.ID_INFERENCE_PATTERN).cast("int")).alias("m"),
    )
    score = (F.lit(config.ID_INFERENCE_DISTINCT_WEIGHT) * (F.col("d") / F.col("n"))
             + F.lit(config.ID_INFERENCE_PATTERN_WEIGHT) * (F.col("m") / F.col("n")))
    best = per_col.groupBy(*SHEET).agg(
        F.min(F.struct((-score).alias("neg"), F.col("col_idx"))).alias("b"))
    best = no_id.join(best, SHEET, "left")
    ok = -F.col("b.neg") >= config.ID_INFERENCE_MIN_SCORE
    return best.select(*SHEET, F.when(ok, F.col("b.col_idx")).cast("int").alias("col_idx"),
                       (-F.col("b.neg")).cast("double").alias("score"))


def role_columns(roles: DataFrame, inferred: DataFrame) -> DataFrame:
    """All role columns per sheet: resolved roles plus inferred id columns."""
    inf = inferred.where(F.col("col_idx").isNotNull()).select(*SHEET, F.lit("id").alias("role"), "col_idx")
    return roles.select(*SHEET, "role", "col_idx").unionByName(inf)


def sheet_rows(data: DataFrame, role_cols: DataFrame) -> DataFrame:
    """One row per data row of a sheet with an id column, fields by role (absent or null as '').

    The cells are brought together by sheet, once: rows are put together there, and can be compared within
    their sheet afterwards without moving again.
    """
    with_id = role_cols.where(F.col("role") == "id").select(*SHEET)
    cells = data.join(role_cols.join(with_id, SHEET, "left_semi"), [*SHEET, "col_idx"]).select(
        "source_file", "month_key", "sheet_idx", "row_idx", "role", "value").repartition(*SHEET)
    fields = cells.groupBy("source_file", "month_key", "sheet_idx", "row_idx").agg(
        *[F.max(F.when(F.col("role") == role, F.col("value"))).alias(role) for role in config.MASTER_ROLES])
    return fields.select(
        "source_file", "month_key", "sheet_idx", "row_idx",
        T.clean_id("id").alias("employee_id"),
        T.clean_text("name").alias("employee_name"),
        T.clean_text("department").alias("department"),
        T.clean_id("cost_center").alias("cost_center"),
        T.clean_text("type").alias("employee_type"),
        T.clean_text("front_back").alias("front_back"),
    ).where(F.col("employee_id") != "")


def dedup_master_in_sheet(rows: DataFrame) -> DataFrame:
    """Per sheet and clean id, the most complete row (smallest row_idx on ties); rows are never merged."""
    fields = ["employee_name", "department", "cost_center", "employee_type", "front_back"]
    score = sum((F.col(f) != "").cast("int") for f in fields)
    scored = rows.withColumn("score", score.cast("int"))
    best = scored.groupBy("source_file", "month_key", "sheet_idx", "employee_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "row_idx", *fields, "score")).alias("b"))
    return best.select("source_file", "month_key", "sheet_idx", F.col("b.row_idx").alias("row_idx"),
                       "employee_id", *[F.col(f"b.{f}").alias(f) for f in fields], F.col("b.score").alias("score"))


def pick_sheet_by_layout(cells: DataFrame, compact: DataFrame) -> DataFrame:
    """Mapping sheet of each workbook from its name hint, else from header keywords.

    Tiers: trimmed name equals the hint; name contains the hint; first-row keyword score
    (one per keyword found, one more if the sheet has rows below) of at least 4.
    """
    sheets = workbook_sheets(cells).withColumn("hint", T.sheet_hint("month_key"))
    first = compact.where(F.col("row_pos") == 0).select(*SHEET, F.lower("value").alias("low"))
    kw = first.groupBy(*SHEET).agg(
        *[F.max(F.col("low").contains(k).cast("int")).alias(f"k{i}")
          for i, k in enumerate(config.LAYOUT_SCORE_KEYWORDS)])
    kw_score = sum(F.col(f"k{i}") for i in range(len(config.LAYOUT_SCORE_KEYWORDS)))
    below = compact.where(F.col("row_pos") >= 1).select(*SHEET).distinct().withColumn("has_rows", F.lit(1))
    scored = (sheets.join(kw.select(*SHEET, kw_score.alias("kw")), SHEET, "left")
              .join(below, SHEET, "left")
              .withColumn("score", (F.coalesce("kw", F.lit(0)) + F.coalesce("has_rows", F.lit(0))).cast("int")))
    agg = scored.groupBy(*WORKBOOK).agg(
        F.min(F.when(T.strip("sheet_name") == F.col("hint"), F.col("sheet_idx"))).alias("exact"),
        F.min(F.when(F.col("sheet_name").contains(F.col("hint")), F.col("sheet_idx"))).alias("contains"),
        F.min(F.struct((-F.col("score")).alias("neg"), "sheet_idx")).alias("best"),
    )
    best_ok = -F.col("best.neg") >= config.LAYOUT_MIN_SCORE
    tier = (F.when(F.col("exact").isNotNull(), F.lit("exact"))
            .when(F.col("contains").isNotNull(), F.lit("contains"))
            .when(best_ok, F.lit("score")))
    sheet_idx = F.coalesce("exact", "contains", F.when(best_ok, F.col("best.sheet_idx")))
    return agg.select(
        *WORKBOOK, sheet_idx.cast("int").alias("sheet_idx"), tier.alias("tier"),
        F.when(tier == "score", -F.col("best.neg")).cast("int").alias("score"),
        F.when(tier.isNull(), F.lit("no mapping sheet")).alias("error"),
    )


def pick_sheet_by_overlap(candidates: DataFrame, role_cols: DataFrame, deduped: DataFrame,
                          payroll_ids: DataFrame, layout: DataFrame) -> DataFrame:
    """Master sheet of each workbook: the candidate sharing most canonical ids with the month's payroll.

    Ties go to the lower candidate rank. When every overlap is 0, or no candidate yields an
    id column, the layout choice is used (method 'layout').
    ``payroll_ids``: distinct month_key, canonical employee_id of the payroll fact.
    """
    parsed = candidates.join(role_cols.where(F.col("role") == "id").select(*SHEET).distinct(), SHEET, "left_semi")
    ids = (deduped.select("source_file", "sheet_idx", "month_key", T.canonical_digits("employee_id").alias("cid"))
           .distinct())
    hits = (ids.join(payroll_ids.select("month_key", F.col("employee_id").alias("cid")), ["month_key", "cid"],
                     "left_semi")
            .groupBy(*SHEET).agg(F.count("*").alias("overlap")))
    scored = parsed.join(hits, SHEET, "left").withColumn("overlap", F.coalesce("overlap", F.lit(0)).cast("bigint"))
    best = scored.groupBy(*WORKBOOK).agg(
        F.min(F.struct((-F.col("overlap")).alias("neg"), "candidate_rank", "sheet_idx")).alias("b"))
    books = candidates.select(*WORKBOOK).distinct()
    joined = books.join(best, WORKBOOK, "left").join(
        layout.select(*WORKBOOK, F.col("sheet_idx").alias("layout_idx")), WORKBOOK, "left")
    by_overlap = F.coalesce(-F.col("b.neg"), F.lit(0)) > 0
    return joined.select(
        *WORKBOOK,
        F.when(by_overlap, F.col("b.sheet_idx")).otherwise(F.col("layout_idx")).cast("int").alias("sheet_idx"),
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("overlap"),
        F.when(by_overlap, F.lit("overlap")).otherwise(F.lit("layout")).alias("method"),
    )


def mapping_rejects(layout: DataFrame, chosen: DataFrame, deduped: DataFrame) -> DataFrame:
    """Workbooks that add nothing to the employee master, with the reason, for follow-up with senders.

    Reasons: 'no candidate mapping sheet' (no sheet is named or laid out like a mapping sheet),
    'no mapping sheet could be chosen' (candidates exist but none yields an id column and
    none matches the layout), 'no employee rows with an id' (a sheet was chosen, but no row
    of the workbook's candidate sheets has an id). Every input has one row per workbook,
    sheet or sheet row, reduced to one row per workbook before the joins.
    """
    books = layout.select(*WORKBOOK).unionByName(chosen.select(*WORKBOOK)).distinct()
    picked = chosen.select(*WORKBOOK, F.col("sheet_idx").isNotNull().alias("_picked"))
    filled = deduped.where(T.strip(F.coalesce(F.col("employee_id"), F.lit(""))) != "").select(*WORKBOOK).distinct()
    rest = books.join(picked, WORKBOOK, "left").join(filled.withColumn("_filled", F.lit(True)), WORKBOOK, "left")
    reason = (F.when(F.col("_picked").isNull(), "no candidate mapping sheet")
              .when(~F.col("_picked"), "no mapping sheet could be chosen")
              .when(F.col("_filled").isNull(), "no employee rows with an id"))
    return rest.select(*WORKBOOK, reason.alias("reason")).where(F.col("reason").isNotNull())


def merge_master_sheets(deduped: DataFrame, candidates: DataFrame, chosen: DataFrame) -> DataFrame:
    """One master row per month and canonical id over all candidate sheets of the month's workbooks.

    Highest completeness wins; ties go to the chosen sheet, then the lower candidate rank,
    then source_file, then the smaller row_idx. Workbooks with no chosen sheet contribute nothing.
    """
    usable = chosen.where(F.col("sheet_idx").isNotNull()).select(
        *WORKBOOK, F.col("sheet_idx").alias("chosen_idx"))
    rows = (deduped.join(candidates.select(*SHEET, "candidate_rank"), SHEET)
            .join(usable, WORKBOOK)
            .withColumn("employee_id", T.canonical_digits("employee_id"))
            .withColumn("cost_center", T.pad_cost_center("cost_center")))
    fields = ["employee_name", "department", "cost_center", "employee_type", "front_back"]
    key = F.struct(
        (-F.col("score")).alias("neg"),
        F.when(F.col("sheet_idx") == F.col("chosen_idx"), 0).otherwise(1).alias("not_chosen"),
        "candidate_rank", "source_file", "row_idx", "sheet_idx", *fields)
    best = rows.groupBy("month_key", "employee_id").agg(F.min(key).alias("b"))
    return best.select("month_key", "employee_id", *[F.col(f"b.{f}").alias(f) for f in fields],
                       F.col("b.source_file").alias("source_file"), F.col("b.sheet_idx").alias("sheet_idx"))


def mapping_sheet_total(chosen: DataFrame, labels: DataFrame, data: DataFrame) -> DataFrame:
    """Payroll total printed on each chosen mapping sheet.

    The leftmost salary-like column with a non-zero value, else every numeric column whose
    label is not an id, name or attribute column, else 0. Cells read as accounting amounts.
    """
    picked = chosen.where(F.col("sheet_idx").isNotNull()).select(*WORKBOOK, "sheet_idx")
    cells = data.join(picked.select(*SHEET), SHEET, "left_semi").select(
        *SHEET, "col_idx", T.accounting_amount("value").alias("amt"))
    per_col = cells.groupBy(*SHEET, "col_idx").agg(
        F.sum("amt").alias("total"),
        F.max((F.coalesce(F.col("amt"), F.lit(0)) != 0).cast("int")).alias("non_zero"),
        F.max(F.col("amt").isNotNull().cast("int")).alias("numeric"),
    )
    low = F.lower("label")
    lab = labels.select(*SHEET, "col_idx", T.contains_any(low, config.SALARY_KEYWORDS).alias("salary_like"),
                        T.contains_any(low, config.SHEET_TOTAL_EXCLUDED).alias("excluded"))
    cols = per_col.join(lab, [*SHEET, "col_idx"], "left").fillna(False, ["salary_like", "excluded"])
    agg = cols.groupBy(*SHEET).agg(
        F.min(F.when(F.col("salary_like") & (F.col("non_zero") == 1),
                     F.struct("col_idx", "total"))).alias("salary"),
        F.sum(F.when((F.col("numeric") == 1) & ~F.col("excluded"), F.col("total"))).alias("others"),
    )
    total = F.coalesce(F.col("salary.total"), F.col("others"), F.lit(0)).cast(config.MONEY)
    return picked.join(agg, SHEET, "left").select("source_file", "month_key", "sheet_idx", total.alias("total"))
