"""Generic column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_int(text) -> Column:
    """The integer a text key denotes when it is written in canonical decimal
    form (no sign, blank or leading zero), else NULL.

    Equality on the result is the same as comparing the text with an integer
    key written as a string, but it lets text-keyed and integer-keyed tables
    share one hash partitioning.
    """
    t = col(text)
    as_int = t.try_cast(T.IntegerType())
    return F.when(as_int.cast("string") == t, as_int)


def prefix(c, n: int) -> Column:
    """The first ``n`` characters (1-based substring)."""
    return F.substring(col(c), 1, n)


def fill_missing(c, value) -> Column:
    """Replace NULL (and NaN for floating point) by ``value``."""
    c = col(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(value))


def safe_ratio(num, den) -> Column:
    """True division as a double, NULL instead of an error when den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_blank(c) -> Column:
    """True only for the empty string; NULL is not blank."""
    return col(c).eqNullSafe("")


# The code points with the Unicode White_Space property.
WHITE_SPACE_CLASS = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def is_white(c) -> Column:
    """True for '' and for text made only of Unicode white space; NULL stays NULL."""
    return F.regexp_like(col(c), F.lit(f"^{WHITE_SPACE_CLASS}*$"))


def dated_label(prefix_text: str, run_date: _dt.date | str) -> str:
    """``prefix_YYYY-MM-DD``; the run date is fixed once per run."""
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return f"{prefix_text}_{run_date.strftime('%Y-%m-%d')}"
