"""Column expressions with the null, NaN and infinity rules of the pipeline.

Spark's comparisons return NULL on a NULL operand and treat NaN as larger than
any number; these helpers give the pandas-style answers the features rely on:
a comparison with a missing operand is false, a ratio over zero is a signed
infinity, and row sums skip missing cells.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c) -> Column:
    """True when the cell is NULL or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def present(c) -> Column:
    """Not NULL and not NaN (infinity is present)."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def finite(c) -> Column:
    """Not NULL, not NaN and not infinite."""
    c = col_(c)
    return present(c) & (F.abs(c) < F.lit(POS_INF))


def finite_or_null(c) -> Column:
    """The value when finite, else NULL (infinity to missing)."""
    c = col_(c)
    return F.when(finite(c), c.cast("double"))


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def present_sql(name: str) -> str:
    """SQL text: the value as double when not NULL and not NaN, else NULL."""
    q = quote(name)
    return f"CASE WHEN {q} IS NOT NULL AND NOT isnan(CAST({q} AS DOUBLE)) THEN CAST({q} AS DOUBLE) END"


def finite_sql(name: str) -> str:
    """SQL text: the value as double when finite, else NULL.

    Wide projections are built from SQL text so that one call into the JVM
    defines every column.
    """
    q = quote(name)
    return (f"CASE WHEN {q} IS NOT NULL AND NOT isnan(CAST({q} AS DOUBLE)) "
            f"AND abs(CAST({q} AS DOUBLE)) < double('Infinity') THEN CAST({q} AS DOUBLE) END")


def flag(cond: Column) -> Column:
    """A comparison whose missing operand gives false instead of NULL."""
    return F.coalesce(cond, F.lit(False))


def gt(a, b) -> Column:
    a, b = col_(a), col_(b) if not isinstance(b, (int, float)) else F.lit(b)
    return flag(F.when(present(a) & present(b), a > b))


def lt(a, b) -> Column:
    a, b = col_(a), col_(b) if not isinstance(b, (int, float)) else F.lit(b)
    return flag(F.when(present(a) & present(b), a < b))


def eq(a, b) -> Column:
    a, b = col_(a), col_(b) if not isinstance(b, (int, float)) else F.lit(b)
    return flag(F.when(present(a) & present(b), a == b))


def in_set(c, values) -> Column:
    """Exact membership; NULL is never a member."""
    return flag(col_(c).isin(list(values)))


def signed_ratio(a, b) -> Column:
    """a / b with x/0 = +inf or -inf by the sign of x, 0/0 = NULL.

    A NULL or NaN operand gives NULL.  Never raises under ANSI mode.
    """
    a, b = col_(a).cast("double"), col_(b).cast("double")
    return (
        F.when(missing(a) | missing(b), F.lit(None).cast("double"))
        .when(b != 0, F.try_divide(a, b))
        .when(a > 0, F.lit(POS_INF))
        .when(a < 0, F.lit(NEG_INF))
        .otherwise(F.lit(None).cast("double"))
    )


def row_sum(cols) -> Column:
    """Sum of the present values of the columns; 0 when none is present."""
    terms = [F.when(present(c), col_(c).cast("double")).otherwise(F.lit(0.0)) for c in cols]
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def row_count_present(cols) -> Column:
    terms = [present(c).cast("long") for c in cols]
    out = terms[0] if terms else F.lit(0)
    for t in terms[1:]:
        out = out + t
    return out


def row_mean(cols) -> Column:
    """Mean of the present values; NULL when none is present."""
    n = row_count_present(cols)
    return F.when(n > 0, row_sum(cols) / n)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_numeric(dtype: T.DataType) -> bool:
    return is_integral(dtype) or is_floating(dtype) or isinstance(dtype, (T.DecimalType, T.BooleanType))


_UNSAFE = re.compile(r"[^A-Za-z0-9_]+")


def sanitize_name(name: str) -> str:
    """Delete every character outside ASCII letters, digits and underscore."""
    return _UNSAFE.sub("", name)


def unique_names(names) -> list[str]:
    """Suffix repeats _2, _3, ... so names are unique ignoring case.

    The suffix counts the earlier occurrences of the same name (ignoring
    case); a suffixed name that itself collides is numbered further.
    """
    seen: dict[str, int] = {}
    taken: set[str] = set()
    out = []
    for n in names:
        k = n.lower()
        if k not in seen and k not in taken:
            seen[k] = 1
            taken.add(k)
            out.append(n)
            continue
        c = seen.get(k, 1)
        while True:
            c += 1
            cand = f"{n}_{c}"
            if cand.lower() not in taken:
                break
        seen[k] = c
        taken.add(cand.lower())
        out.append(cand)
    return out
