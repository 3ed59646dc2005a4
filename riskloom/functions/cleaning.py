"""Scalar cleaning and date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z because $ would let a trailing newline through.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text written exactly as ``yyyy-MM-dd``; anything else is null.

    ``fmt='yyyy_MM_dd'`` accepts the underscore tags used in file names.
    """
    c = _col(c).cast("string")
    if fmt == "yyyy-MM-dd":
        # The pattern fixes the layout, so the fast built-in date cast is
        # exact here (impossible dates such as 2023-02-30 become null).
        return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))
    return F.when(c.rlike(DATE_PATTERN.replace("-", "_")), F.try_to_date(c, fmt))


def parse_any_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy_MM_dd``."""
    c = _col(c).cast("string")
    return parse_date(F.translate(c, "_", "-"))


def clean_number(c: str | Column, remove_underscores: bool = True) -> Column:
    """Read text as a double: optionally delete every underscore first.

    Empty or unreadable text gives null, and so do forms that only a cast would
    accept, such as ``12d``, ``Infinity`` and ``NaN``.
    """
    c = _col(c).cast("string")
    if remove_underscores:
        c = F.replace(c, F.lit("_"), F.lit(""))
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def strip_padding(c: str | Column) -> Column:
    """Remove underscores at both ends only, then read a double."""
    c = _col(c).cast("string")
    c = F.regexp_replace(c, r"^_+|_+\z", "")
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def bounded_number(value: Column, min_val: float | None = None, max_val: float | None = None) -> Column:
    """Below ``min_val`` gives null; above ``max_val`` gives ``max_val``.

    Written with ``when`` rather than ``least``, which would turn a null into
    the maximum.
    """
    if min_val is not None:
        value = F.when(value >= F.lit(min_val), value)
    if max_val is not None:
        value = F.when(value > F.lit(max_val), F.lit(float(max_val))).otherwise(value)
    return value


def truncate_to_int(value: Column) -> Column:
    """Drop any fraction toward zero; values outside the int range are null."""
    return value.try_cast("int")


def truncate(value: Column) -> Column:
    """Drop any fraction toward zero, staying a double (no overflow)."""
    return value - (value % F.lit(1.0))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round half up (away from zero) to ``scale`` decimals."""
    return F.round(value, scale)


def null_if_in(c: str | Column, values) -> Column:
    """Null when the text equals one of ``values`` exactly."""
    c = _col(c)
    return F.when(~c.isin(list(values)), c)


def regex_keep(c: str | Column, pattern: str) -> Column:
    """Keep the value only when it matches ``pattern``."""
    c = _col(c)
    return F.when(c.rlike(pattern), c)


def range_flag(value: Column, lo, hi) -> Column:
    """1 when ``lo <= value <= hi``, else 0 (null gives 0)."""
    return F.when(value.between(lo, hi), F.lit(1)).otherwise(F.lit(0))


def threshold_flag(value: Column, threshold: float = 0.0) -> Column:
    """1 when strictly above ``threshold``, else 0 (null gives 0)."""
    return F.when(value > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def parse_duration_part(c: str | Column, unit: str) -> Column:
    """The integer written before ``unit`` ('Years' or 'Months'), or null."""
    c = _col(c)
    return F.regexp_extract(c, rf"(\d+)\s+{unit}", 1).try_cast("int")


def parse_loan_list(c: str | Column) -> Column:
    """Split a loan-type list such as 'A, B, and C' into its items.

    Each word 'and' with its following spaces is deleted, then the text is
    split on commas and the spaces after them. Null gives an empty array and
    duplicates are kept; 'A and B' without a comma becomes the single item 'A B'.
    """
    c = _col(c)
    empty = F.array().cast("array<string>")
    return F.when(c.isNotNull(), F.split(F.regexp_replace(c, r"\band\s+", ""), r",\s*")).otherwise(empty)


def default_array(c: str | Column, default: str) -> Column:
    """Replace a null or empty array with ``[default]``."""
    c = _col(c)
    return F.when(F.coalesce(F.size(c), F.lit(0)) > 0, c).otherwise(F.array(F.lit(default)))


def month_floor(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def month_shift(c: str | Column, months: int | Column) -> Column:
    """Add calendar months, clamped to the month's end."""
    return F.add_months(_col(c), months)
