"""Keyword and alias matching as column expressions.

The rule lists are fixed and short, so each match is unrolled into one expression
per list entry. This keeps matching inside a single projection (no join against a
rule table) and lets every row be classified where it sits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions.text import normalize_item_name, strip


def first_keyword_rank(label: Column, keywords) -> Column:
    """1-based rank of the first keyword (in list order) the lower-cased label contains; null if none.

    Blank or null labels match nothing.
    """
    low = F.lower(label)
    out = F.lit(None).cast("int")
    for rank in range(len(keywords), 0, -1):
        out = F.when(low.contains(keywords[rank - 1]), F.lit(rank)).otherwise(out)
    return F.when(label.isNotNull() & (label != ""), out)


def pay_item_group_rank(item: Column) -> Column:
    """Display group of a pay item: first alias group contained in its normalised name; 20 if none."""
    norm = normalize_item_name(item)
    groups = config.PAY_ITEM_GROUPS
    out = F.lit(len(groups) + 1)
    for rank in range(len(groups), 0, -1):
        hit = F.lit(False)
        for alias in groups[rank - 1]:
            hit = hit | norm.contains(alias)
        out = F.when(hit, F.lit(rank)).otherwise(out)
    return out.cast("int")


def _alias_pattern(alias: str) -> str:
    """Regex finding an alias; Latin ends must sit on word boundaries."""
    body = re.escape(alias)
    start = r"(?<![a-z0-9])" if re.match(r"[a-z0-9]", alias) else ""
    end = r"(?![a-z0-9])" if re.search(r"[a-z0-9]$", alias) else ""
    return start + body + end


def report_key(item: Column) -> Column:
    """The form of a pay item that report aliases are matched against: trimmed, lower-cased."""
    return F.lower(strip(item))


def report_column(item: Column) -> Column:
    """Report amount column of a pay item, or null."""
    return report_column_of_key(report_key(item))


def report_column_of_key(low: Column) -> Column:
    """Report amount column of a trimmed, lower-cased pay item, or null.

    An alias equal to it wins; else the longest alias found in it (Latin aliases as
    whole words); else report column order. Each alias match is scored as one integer
    (exact first, then longer, then column order) and the smallest score wins.
    """
    names = [name for name, _ in config.REPORT_COLUMNS]
    scores = []
    for order, (_, aliases) in enumerate(config.REPORT_COLUMNS):
        for alias in aliases:
            rank = (100 - len(alias)) * 100 + order
            scores.append(F.when(low == alias, F.lit(rank))
                          .when(low.rlike(_alias_pattern(alias)), F.lit(1_000_000 + rank)))
    best = F.least(*scores)
    return F.when(best.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), (best % 100 + 1).cast("int")))


def report_alias_exact(item: Column) -> Column:
    """True when the trimmed, lower-cased item equals an alias of its report column."""
    return report_key(item).isin(*[a for _, aliases in config.REPORT_COLUMNS for a in aliases])
