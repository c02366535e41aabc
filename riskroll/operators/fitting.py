"""Fitted cleaning parameters: medians, robust scale, tail bounds, one-hot levels.

Every fit returns a small long table (one row per column or per level) that
a later projection applies.  Quantiles come from the exact rank engine; only
per-column results and category levels (size-checked) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.functions.expressions import quote, sanitize_name, unique_names
from riskroll.operators import ranks

MAX_INDICATORS = 10_000  # levels of one column that become columns of a wide table


def _names(spark, cols):
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")


def median_fit(df: DataFrame, cols) -> DataFrame:
    """(column, median, filled_cells): exact median of finite values and the
    number of cells (NULL, NaN or infinite) it fills."""
    return median_of_counts(ranks.value_counts(df, cols), cols, df.count())


def median_of_counts(counts: DataFrame, cols, rows: int) -> DataFrame:
    """``median_fit`` from the ``ranks.value_counts`` of a table with so many rows."""
    med = ranks.quantiles_of_ranks(ranks.ranks_of_counts(counts, ["column"]), ["column"], [0.5], ["median"])
    return (
        F.broadcast(_names(counts.sparkSession, cols)).join(med, "column", "left")
        .select("column", "median", (F.lit(rows) - F.coalesce("n", F.lit(0))).cast("long").alias("filled_cells"))
    )


def robust_scale_fit(df: DataFrame, cols) -> DataFrame:
    """(column, q1, median, q3, scale): linear-interpolation quartiles of finite
    values; scale is the interquartile range, or 1 when that is 0."""
    cols = list(cols)
    ranked = ranks.ranks_of_counts(ranks.value_counts(df, cols), ["column"])
    q = ranks.quantiles_of_ranks(ranked, ["column"], [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return (
        F.broadcast(_names(df.sparkSession, cols)).join(q, "column", "left")
        .select("column", "q1", "median", "q3", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))
    )


def winsor_fit(df: DataFrame, cols, limit: float = 0.01, min_distinct: int = 3) -> DataFrame:
    """(column, n, limit, lower, upper): two-sided tail clipping bounds.

    With at most ``min_distinct`` distinct finite values nothing is clipped.
    Otherwise, for l = limit, limit/2, ... and k = floor(l n), the bounds are
    the (k+1)-th and (n-k)-th smallest finite values; the first l whose
    clipped column keeps at least ``min_distinct`` distinct values wins (at
    k = 0 nothing is clipped, so the search ends).  Every halving is
    evaluated at once from one rank table restricted to the two tails.
    """
    return winsor_of_counts(ranks.value_counts(df, cols), cols, limit, min_distinct)


def filled_counts(counts: DataFrame, medians: list) -> DataFrame:
    """Value counts after filling, from those before it and the collected rows of ``median_fit``."""
    filled = [(r["column"], float(r["median"]), r["filled_cells"]) for r in medians if r["median"] is not None and r["filled_cells"]]
    added = counts.sparkSession.createDataFrame(filled, "column string, value double, cnt long")
    return counts.unionByName(added).groupBy("column", "value").agg(F.sum("cnt").alias("cnt"))


def winsor_of_counts(counts: DataFrame, cols, limit: float = 0.01, min_distinct: int = 3) -> DataFrame:
    """``winsor_fit`` from the ``ranks.value_counts`` of a table."""
    cols = list(cols)
    spark = counts.sparkSession
    r = ranks.ranks_of_counts(counts, ["column"]).cache()
    try:
        stats = {row["column"]: (row["n"], row["d"]) for row in
                 r.groupBy("column").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("d")).collect()}
        cand = []
        for c in cols:
            n, d = stats.get(c, (0, 0))
            if d <= min_distinct:
                continue
            lim, j = float(limit), 0
            while True:
                k = int(lim * n)
                cand.append((c, j, lim, k, int(n), int(d)))
                if k == 0:
                    break
                lim, j = lim / 2, j + 1
        if cand:
            cands = spark.createDataFrame(cand, "column string, j int, l double, k long, cn long, d long")
            kmax = cands.groupBy("column").agg(F.max("k").alias("kmax"))
            tails = r.join(F.broadcast(kmax), "column").where(
                (F.col("rank_lo") <= F.col("kmax") + 1) | (F.col("rank_hi") >= F.col("n") - F.col("kmax"))
            )
            lo_rank, hi_rank = F.col("k") + 1, F.col("cn") - F.col("k")
            per = tails.join(F.broadcast(cands), "column").groupBy("column", "j", "l", "d").agg(
                F.max(F.when((F.col("rank_lo") <= lo_rank) & (F.col("rank_hi") >= lo_rank), F.col("value"))).alias("lower"),
                F.max(F.when((F.col("rank_lo") <= hi_rank) & (F.col("rank_hi") >= hi_rank), F.col("value"))).alias("upper"),
                F.count(F.when(F.col("rank_hi") < lo_rank, 1)).alias("below"),
                F.count(F.when(F.col("rank_lo") > hi_rank, 1)).alias("above"),
            )
            ok = per.where(F.col("d") - F.col("below") - F.col("above") >= min_distinct)
            best = ok.groupBy("column").agg(F.min_by(F.struct("l", "lower", "upper"), F.col("j")).alias("b"))
            chosen = {row["column"]: (row["b"]["l"], row["b"]["lower"], row["b"]["upper"]) for row in best.collect()}
        else:
            chosen = {}
    finally:
        r.unpersist()
    rows = [(c, int(stats.get(c, (0, 0))[0]), *chosen.get(c, (None, None, None))) for c in cols]
    return spark.createDataFrame(rows, "column string, n bigint, limit double, lower double, upper double")


def category_levels(df: DataFrame, cols, most: int | None = MAX_INDICATORS) -> dict[str, list[str]]:
    """Sorted distinct texts per column (NULL as 'missing' when present), in one job for all columns.

    With ``most``, the number of levels is checked before they are collected: a table can't have a column for each
    of more levels.
    """
    cols = list(cols)
    if not cols:
        return {}
    items = F.expr("explode(array(" + ", ".join(
        f"named_struct('c', {i}, 'v', coalesce(CAST({quote(c)} AS STRING), 'missing'))" for i, c in enumerate(cols)
    ) + "))")
    lv = df.select(items.alias("p")).select("p.c", "p.v").distinct()
    if most is not None:
        big = [cols[r["c"]] for r in lv.groupBy("c").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > most).collect()]
        if big:
            raise ValueError(f"columns with more than {most} levels can't become indicator columns: {big}")
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in lv.collect():
        out[cols[r["c"]]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def one_hot_names(levels: dict[str, list[str]]) -> list[tuple[str, str, int, str]]:
    """(column, level, position, feature_name) with safe, case-insensitively unique names."""
    rows = [(c, lv, i + 1, sanitize_name(f"{c}_{lv}")) for c, lvs in levels.items() for i, lv in enumerate(lvs)]
    names = unique_names([r[3] for r in rows])
    return [(c, lv, p, nm) for (c, lv, p, _), nm in zip(rows, names)]
