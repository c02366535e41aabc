"""Exact order statistics that hold up on skewed groups.

``F.median`` and ``F.percentile`` keep every distinct value of a group in one
in-memory buffer, which breaks when one key (a loan, a column) holds a large
share of all rows.  Here a group's values are first reduced to value counts
(a partial, map-side combined aggregate), then dealt to buckets by their
leading digits, as in radix selection: ``_digits`` maps a value to a whole
number that never falls as the value rises, and every power of two is split
into over 11,000 buckets.  A hot group is thereby spread over many tasks, and
since the bucket depends on the value alone, rows needn't meet the extremes or
the size of their group first.  Bucket totals give per-bucket offsets (a window
over the group's buckets), each bucket ranks its own values, and offset plus
local rank is the exact 1-based position of every distinct value.  Every branch
of the plan (and every recomputation after a lost executor) agrees on the
buckets.  Quantiles are then a filter plus a decomposable aggregate.

Input is always a *long* table: group columns, ``column`` (the name of the
measured column) and ``value`` (double, only the values to be ranked).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.functions.expressions import finite_sql, present_sql, quote, sql_string
from riskroll.session import ship_package

CELLS_AT_ONCE = 2_000_000  # counted together in a task


def to_long(df: DataFrame, keys, cols, *, finite_only: bool = True) -> DataFrame:
    """Unpivot ``cols`` into (keys..., column, value), keeping present values.

    With ``finite_only`` NULL, NaN and infinities are left out; otherwise only
    NULL and NaN are.  Built as SQL text: one call into the JVM however wide.
    """
    keys = [quote(k) for k in keys]
    value = finite_sql if finite_only else present_sql
    items = "explode(array(" + ", ".join(
        f"named_struct('column', {sql_string(c)}, 'value', {value(c)})" for c in cols) + ")) AS _kv"
    return (
        df.selectExpr(*keys, items)
        .selectExpr(*keys, "_kv.column", "_kv.value")
        .where(F.col("value").isNotNull())
    )


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(column, value, cnt) of the finite values of ``cols``.

    Each task sorts and counts its own values, column by column; only distinct ones are shuffled.
    """
    cols = list(cols)
    ship_package(df.sparkSession)

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, column in enumerate(pa.Table.from_batches(held).columns):
            value, cnt = np.unique(column.drop_null().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), i, np.int32)), pa.array(value), pa.array(cnt)], names=["_c", "value", "cnt"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += batch.num_rows * len(cols)
            if cells >= CELLS_AT_ONCE:
                yield from counted(held)
                held, cells = [], 0
        if held:
            yield from counted(held)

    values = df.selectExpr(*(f"{finite_sql(c)} AS _{i}" for i, c in enumerate(cols)))
    names = "array(" + ", ".join(map(sql_string, cols)) + ")"
    return (values.mapInArrow(count, "_c int, value double, cnt long").groupBy("_c", "value").agg(F.sum("cnt").alias("cnt"))
            .selectExpr(f"element_at({names}, _c + 1) AS column", "value", "cnt"))


# Buckets in each e-fold of a value's size.
PER_EFOLD = 1 << 14


def _digits(value: F.Column) -> F.Column:
    """A whole number that orders as ``value`` does, though near values may share it.

    Logarithms spread values of any size evenly; 2**40 makes values down to 1e-12 count as large.
    """
    size = F.least(F.log1p(F.abs(value) * F.lit(2.0 ** 40)), F.lit(750.0))  # 750: beyond the largest double
    return F.floor(F.signum(value) * size * PER_EFOLD).cast("long")


def _bucketed(df: DataFrame, groups, order_col: str, weight: str, descending: bool = False) -> DataFrame:
    """Add ``_off`` (weight of earlier buckets of the group), ``_cum`` (running
    weight within the bucket, inclusive, in order) and ``n`` (group total).

    Rows are ordered by ``order_col`` (then by any tie-break the caller adds
    through ``_tie``) within each group.
    """
    g = list(groups) or ["_g0"]
    src = df if groups else df.withColumn("_g0", F.lit(0))
    bucket = _digits(F.col(order_col).cast("double"))
    with_b = src.withColumn("_b", -bucket if descending else bucket)
    per_b = with_b.groupBy(*g, "_b").agg(F.sum(weight).alias("_bc"))
    wg = Window.partitionBy(*g)
    offs = per_b.select(
        *g, "_b",
        F.coalesce(F.sum("_bc").over(wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bc").over(wg).alias("n"),
    )
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc()] + ([F.col("_tie").asc()] if "_tie" in df.columns else [])
    local = with_b.withColumn("_cum", F.sum(weight).over(
        Window.partitionBy(*g, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    out = local.join(offs, [*g, "_b"]).drop("_b")
    return out.drop("_g0") if not groups else out


def value_ranks(long: DataFrame, groups) -> DataFrame:
    """Distinct values per group with their exact 1-based rank range.

    Returns (groups..., value, cnt, n, rank_lo, rank_hi): ``cnt`` copies of
    ``value`` occupy positions rank_lo..rank_hi of the group's ascending
    order, and ``n`` is the group's number of values.
    """
    return ranks_of_counts(long.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("cnt")), groups)


def ranks_of_counts(counts: DataFrame, groups) -> DataFrame:
    """``value_ranks`` of values that are counted already: (groups..., value, cnt), each value once."""
    g = list(groups)
    r = _bucketed(counts, g, "value", "cnt")
    return r.select(
        *g, "value", "cnt", "n",
        (F.col("_off") + F.col("_cum") - F.col("cnt") + 1).alias("rank_lo"),
        (F.col("_off") + F.col("_cum")).alias("rank_hi"),
    )


def value_at(ranks: DataFrame, rank: F.Column) -> F.Column:
    """Aggregate expression: the value at 1-based position ``rank``."""
    return F.max(F.when((F.col("rank_lo") <= rank) & (F.col("rank_hi") >= rank), F.col("value")))


def quantiles(long: DataFrame, groups, probs, names=None) -> DataFrame:
    """Exact linear-interpolation quantiles per group.

    For probability q the 0-based position is q * (n - 1); the result
    interpolates between the values at its floor and ceiling.  Returns
    (groups..., n, one column per probability).
    """
    return quantiles_of_ranks(value_ranks(long, groups), groups, probs, names)


def quantiles_of_ranks(ranks: DataFrame, groups, probs, names=None) -> DataFrame:
    """``quantiles`` of a table that ``value_ranks`` made."""
    g = list(groups)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    aggs = []
    wanted = None
    for q, name in zip(probs, names):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo = F.floor(pos) + 1
        hi = F.ceil(pos) + 1
        hit = ((F.col("rank_lo") <= lo) & (F.col("rank_hi") >= lo)) | (
            (F.col("rank_lo") <= hi) & (F.col("rank_hi") >= hi)
        )
        wanted = hit if wanted is None else (wanted | hit)
        aggs.append((name, lo, hi, pos))
    picked = ranks.where(wanted)
    exprs = [F.max("n").alias("n")]
    for name, lo, hi, pos in aggs:
        exprs.append(value_at(picked, lo).alias(f"_{name}_lo"))
        exprs.append(value_at(picked, hi).alias(f"_{name}_hi"))
        exprs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_f"))
    out = picked.groupBy(*g).agg(*exprs)
    return out.select(
        *g,
        "n",
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n, *_ in aggs
        ],
    )


def medians(long: DataFrame, groups) -> DataFrame:
    """Exact median per group (mean of the two middle values when even)."""
    return quantiles(long, groups, [0.5], ["median"])


def running_sums(df: DataFrame, order_col: str, sum_cols, *, descending: bool = False) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` over a global order of ``order_col``.

    ``order_col`` must be unique per row (aggregate to distinct values
    first).  Ordered value buckets split the work over many tasks.
    """
    out = df
    for c in sum_cols:
        step = _bucketed(df.select(order_col, c), [], order_col, c, descending=descending)
        out = out.join(step.select(order_col, (F.col("_off") + F.col("_cum")).alias(f"cum_{c}")), order_col)
    return out


def positions(df: DataFrame, order_cols, groups=(), name: str = "position") -> DataFrame:
    """Add the exact 1-based position of each row in the order of ``order_cols``
    within its group.  The order must be total (unique per row).

    Rows are cut into ordered buckets of the first order column (the rest
    break ties inside a bucket), numbered within each bucket and shifted by
    the sizes of the earlier buckets of the same group.
    """
    o = list(order_cols)
    src = df.withColumn("_one", F.lit(1)).withColumn("_tie", F.struct(*o))
    r = _bucketed(src, list(groups), o[0], "_one")
    return r.select(*df.columns, (F.col("_off") + F.col("_cum")).cast("long").alias(name))


def bin_edges(ranks: DataFrame, bins: int) -> DataFrame:
    """Rows of a ``value_ranks`` table whose values end one of ``bins`` equally filled bins, the last one left out."""
    crossed = F.floor(F.col("rank_hi") * bins / F.col("n")) > F.floor((F.col("rank_lo") - 1) * bins / F.col("n"))
    return ranks.where(crossed & (F.col("rank_hi") < F.col("n")))
