"""Column expressions that normalise text typed by senders.

Every function takes and returns a ``Column`` and stays inside Spark's generated
code: no Python runs per row. "Trim" follows Python's ``str.strip`` (all Unicode
white space), because spreadsheet cells carry tabs, no-break spaces and the like
that Spark's ``trim`` would keep. Digits are any Unicode decimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import config

# Unicode white space as Python's str.isspace() sees it (Java's class misses \x1c-\x1f).
_WS = r"[\s\x{1C}-\x{1F}]"
_ALL_WS = rf"(?U){_WS}+"
_NUMBER = r"(?U)^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# The usual spellings, which need no repair; the rules below are only run on other text.
_PLAIN_ID = r"^[0-9]+\z"
_PLAIN_CENTER = rf"^[0-9]{{{config.COST_CENTER_WIDTH},}}\z"
_PLAIN_AMOUNT = r"^-?[0-9]+(?:\.[0-9]+)?\z"
_MONTH_TOKEN = r"(?U)(?<!\d)(0[1-9]|1[0-2])[ _-]?(\d{2})(?!\d)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.isspace() accepts (the set str.strip() removes), by rule.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _is_ink(char: Column) -> Column:
    """True when a text starts with a character of the ranges that hold no white space, as most text does."""
    return ((char >= "!") & (char < "\x7f")) | ((char >= "\u00a1") & (char < "\u1680"))


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip(); null stays null.

    Trimming searches the long list of white space, so values of a named column that need none are passed on as they are.
    """
    col = _col(c)
    trimmed = F.btrim(col, F.lit(PY_WHITESPACE))
    if not isinstance(c, str):
        return trimmed
    return F.when(_is_ink(col) & _is_ink(F.substring(col, -1, 1)), col).otherwise(trimmed)


def clean_text(c) -> Column:
    """Trimmed text, with null as ''."""
    return F.coalesce(strip(c), F.lit(""))


def clean_id(c) -> Column:
    """Employee code as typed in Excel, repaired.

    Trim; drop no-break and zero-width spaces, leading apostrophes, all white space
    and a trailing ``.0``; spellings of "no value" become ''. Null gives ''.
    """
    col = _col(c)
    s = strip(F.coalesce(col, F.lit("")))
    s = F.regexp_replace(s, r"[\x{00A0}\x{200B}]", "")
    s = F.regexp_replace(s, r"^'+", "")
    s = F.regexp_replace(s, _ALL_WS, "")
    s = F.regexp_replace(s, r"\.0+$", "")
    return F.when(col.rlike(_PLAIN_ID), col).when(s.isin(*config.NULL_ID_SPELLINGS), F.lit("")).otherwise(s)


def canonical_digits(c) -> Column:
    """Drop leading zeros of an all-digit value ('000' gives '0'); other text unchanged."""
    col = _col(c)
    return F.when(col.startswith("0"), F.regexp_replace(col, r"(?U)^0+(?=\d+$)", "")).otherwise(col)


def canonical_id(c) -> Column:
    """The join key of an employee: the clean id without leading zeros when all digits."""
    return canonical_digits(clean_id(c))


def pad_cost_center(c) -> Column:
    """Trim, drop a trailing ``.0``, zero-pad all-digit values shorter than six. Null gives ''."""
    col = _col(c)
    s = F.regexp_replace(clean_text(col), r"\.0+$", "")
    width = config.COST_CENTER_WIDTH
    short = s.rlike(r"(?U)^\d+$") & (F.length(s) < width)
    return F.when(col.rlike(_PLAIN_CENTER), col).when(short, F.lpad(s, width, "0")).otherwise(s)


def is_number(c) -> Column:
    """True when the trimmed text is a plain number: sign, digits, point, exponent."""
    col = _col(c)
    return F.coalesce(col.rlike(_PLAIN_AMOUNT) | strip(col).rlike(_NUMBER), F.lit(False))


def to_amount(c) -> Column:
    """Plain number as money, else null. '1,200' and '(50)' are not plain numbers."""
    col = _col(c)
    s = strip(col)
    return F.when(col.rlike(_PLAIN_AMOUNT), col.try_cast(config.MONEY)).when(s.rlike(_NUMBER), s.try_cast(config.MONEY))


def accounting_amount(c) -> Column:
    """Accounting spelling as money: commas removed and '(x)' read as -x; else null."""
    s = F.regexp_replace(strip(c), ",", "")
    s = F.regexp_replace(s, r"^\((.*)\)$", "-$1")
    return to_amount(s)


def is_valid_key(c) -> Column:
    """An id or cost center is valid unless null or a spelling of "no value"."""
    col = _col(c)
    starts_with_digit = (col >= "0") & (col < ":")  # as no spelling of "no value" does
    return col.isNotNull() & (starts_with_digit | ~F.lower(strip(col)).isin(*config.INVALID_KEY_SPELLINGS))


def normalize_item_name(c) -> Column:
    """Pay item for matching: trimmed, lower-cased, spaces removed."""
    return F.regexp_replace(F.lower(strip(c)), " ", "")


def contains_any(c, needles) -> Column:
    """True when the text contains any of the needles (no null result)."""
    col = _col(c)
    out = F.lit(False)
    for needle in needles:
        out = out | F.coalesce(col.contains(needle), F.lit(False))
    return out


def is_cost_item(c) -> Column:
    """A pay item is a cost unless its normalised name holds a non-cost token."""
    return ~contains_any(normalize_item_name(c), config.NON_COST_TOKENS)


def is_salary_item(c) -> Column:
    """A pay item is salary when its lower-cased name holds a salary keyword."""
    return contains_any(F.lower(_col(c)), config.SALARY_KEYWORDS)


def month_from_filename(c) -> Column:
    """'20YY-MM' from the first MM[ -_]YY token with no digit around it; else null."""
    mm = F.regexp_extract(_col(c), _MONTH_TOKEN, 1)
    yy = F.regexp_extract(_col(c), _MONTH_TOKEN, 2)
    return F.when(mm != "", F.concat(F.lit("20"), yy, F.lit("-"), mm))


def month_start(month_key) -> Column:
    """First day of a 'YYYY-MM' month as a date; null when unreadable."""
    return F.try_to_date(F.concat(_col(month_key), F.lit("-01")), "yyyy-MM-dd")


def previous_month(month_key) -> Column:
    """The calendar month before a 'YYYY-MM' month."""
    return F.date_format(F.add_months(month_start(month_key), -1), "yyyy-MM")


def next_month(month_key) -> Column:
    """The calendar month after a 'YYYY-MM' month."""
    return F.date_format(F.add_months(month_start(month_key), 1), "yyyy-MM")


def period_text(month_key) -> Column:
    """'DD/MM/YYYY-DD/MM/YYYY' from the first to the last day of the month."""
    d = month_start(month_key)
    return F.concat(F.date_format(d, "dd/MM/yyyy"), F.lit("-"), F.date_format(F.last_day(d), "dd/MM/yyyy"))


def month_suffix(month_key) -> Column:
    """'MM YY' label of a month, as used in report names."""
    return F.date_format(month_start(month_key), "MM yy")


def buddhist_year_suffix(month_key) -> Column:
    """Two-digit Thai Buddhist year of a month: (year + 543) mod 100."""
    year = F.year(month_start(month_key))
    return F.lpad(((year + config.BUDDHIST_YEAR_OFFSET) % 100).cast("string"), 2, "0")


def sheet_hint(month_key) -> Column:
    """Expected mapping sheet name: '<month without zero>-<Buddhist YY>' (2025-03 gives '3-68')."""
    month = F.month(month_start(month_key))
    return F.concat(month.cast("string"), F.lit("-"), buddhist_year_suffix(month_key))


def count_list_tokens(c) -> Column:
    """Number of non-blank entries of a comma-separated list; "no value" spellings count 0."""
    col = _col(c)
    parts = F.transform(F.split(col, ","), lambda x: strip(x))
    kept = F.filter(parts, lambda x: ~x.isin("", "nan", "None", "<NA>"))
    return F.when(col.isNull() | strip(col).isin("nan", "None", "<NA>"), F.lit(0)).otherwise(F.size(kept)).cast("bigint")
