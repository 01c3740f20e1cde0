"""Column expressions used across the library.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around text fields: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

SQ_METRES_PER_SQ_MILE = 2589988.110336


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def null_tokens_to_null(c: str | Column, tokens: Sequence[str]) -> Column:
    """NULL where the (already stripped) text is one of the null tokens."""
    c = col_(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: str | Column, numeric: bool = True) -> Column:
    """True for NULL, and for NaN in numeric columns (R's ``is.na``).

    The input is referenced once, so the test stays small when the optimizer
    substitutes a long expression for the column.
    """
    c = col_(c)
    return nan_to_null(c).isNull() if numeric else c.isNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN as NULL; the input is referenced once."""
    return F.nanvl(col_(c).cast("double"), F.lit(None).cast("double"))


def any_missing(cols: Iterable[tuple[str, bool]]) -> Column:
    """TRUE when any column is NULL, or NaN for ``(name, is_numeric)`` pairs marked numeric.

    The test is one ``exists`` over an array of the values rather than a long
    OR: a single predicate keeps the optimizer's constraint inference small
    when the columns are themselves long derived expressions.
    """
    cols = list(cols)
    nums = [nan_to_null(name) for name, numeric in cols if numeric]
    others = [F.col(name).cast("string") for name, numeric in cols if not numeric]
    out = F.lit(False)
    for group in (nums, others):
        if group:
            out = out | F.exists(F.array(*group), lambda x: x.isNull())
    return out


def missing_names(cols: Iterable[tuple[str, bool]], sep: str = ",") -> Column:
    """Names of the missing columns, joined in the given order."""
    parts = [F.when(is_missing(name, numeric), F.lit(name)) for name, numeric in cols]
    return F.concat_ws(sep, *parts)


def row_argmax(cols: Sequence[str | Column], names: Sequence[str]) -> Column:
    """Name of the largest column, the first one on a tie; NULL if any input is NULL."""
    exprs = [col_(c) for c in cols]
    top = F.greatest(*exprs)
    out = None
    for expr, name in zip(exprs, names):
        out = (F.when(expr == top, F.lit(name)) if out is None
               else out.when(expr == top, F.lit(name)))
    has_null = F.lit(False)
    for expr in exprs:
        has_null = has_null | expr.isNull()
    return F.when(has_null, F.lit(None).cast("string")).otherwise(out)


def recode(c: str | Column, mapping: Mapping[str, object]) -> Column:
    """Replace values through a literal map; values without an entry become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns; a NULL input gives a NULL sum."""
    exprs = [col_(c) for c in cols]
    out = exprs[0]
    for e in exprs[1:]:
        out = out + e
    return out


def indicator(cond: Column) -> Column:
    """0/1 from a condition, keeping NULL."""
    return cond.cast("int")


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as a double; NULL for a zero or NULL denominator, and for NaN."""
    return nan_to_null(F.try_divide(col_(a).cast("double"), col_(b).cast("double")))


def complement(c: str | Column) -> Column:
    return F.lit(1.0) - col_(c)


def sq_metres_to_sq_miles(c: str | Column) -> Column:
    return col_(c) / F.lit(SQ_METRES_PER_SQ_MILE)


def zero_pad(c: str | Column, width: int) -> Column:
    """Left-pad text with zeros to ``width``; longer text is kept whole."""
    s = col_(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def before_first(c: str | Column, sep: str = ",") -> Column:
    """Text before the first separator (all of it when there is none)."""
    return F.substring_index(col_(c), sep, 1)


def abs_margin(a: str | Column, b: str | Column) -> Column:
    return F.abs(col_(a) - col_(b))


def right_closed_bins(c: str | Column, breaks: Sequence[float]) -> tuple[Column, Column, Column]:
    """Bin number (1-based), lower and upper edge for ``lower < x <= upper``.

    A value at or below the first edge or above the last falls in no bin (NULL).
    """
    x = col_(c)
    b = None
    for i in range(1, len(breaks)):
        cond = (x > F.lit(breaks[i - 1])) & (x <= F.lit(breaks[i]))
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    lo = recode(b, {i: float(breaks[i - 1]) for i in range(1, len(breaks))})
    hi = recode(b, {i: float(breaks[i]) for i in range(1, len(breaks))})
    return b, lo, hi


def whole_number(c: str | Column) -> Column:
    """TRUE when the text is an optional sign followed by decimal digits."""
    return col_(c).rlike(r"^[+-]?[0-9]+$")


def truncated_int(c: str | Column) -> Column:
    """Text read as a number and truncated toward zero to an int; NULL if it is not a number."""
    d = col_(c).try_cast("double")
    return F.when(F.isnan(d), F.lit(None)).otherwise(d).try_cast("int")


def hash_unit(seed: int | str, *keys: str | Column, salt: str = "") -> Column:
    """A reproducible number in [0, 1) from a seed and a key.

    It takes the first 15 hex digits of ``md5("<salt><seed>:<key>")``, so it
    depends on the key values alone and not on partitioning or row order.
    """
    return hash_rank_value(seed, *keys, salt=salt).cast("double") / F.lit(float(1 << 60))


def hash_rank_value(seed: int | str, *keys: str | Column, salt: str = "") -> Column:
    """First 15 hex digits of ``md5("<salt><seed>:<k1>:<k2>...")`` as a long in [0, 2^60)."""
    parts = [F.lit(f"{salt}{seed}")] + [col_(k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(micros_per_day)).cast("int"))
