"""Seeded splits, stratified folds and rebalancing.

Randomness is a 64-bit hash of (seed, key), so every decision depends only on
the seed and the row's key: the same on any partitioning or row order.
Exact counts come from exact positions in hash order, not from Bernoulli
sampling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.operators.ranks import positions

TEST_SHARE = 0.2
N_FOLDS = 4
UNDERSAMPLE_RATIO = 0.66


def seeded_hash(seed: int, key: str) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def split_train_test(df: DataFrame, key: str, seed: int, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split`` = 'test' for exactly ceil(test_share * n) rows, by seeded hash order."""
    n = df.count()
    n_test = math.ceil(test_share * n - 1e-9)
    ranked = positions(df.withColumn("_h", seeded_hash(seed, key)), ["_h", key], name="_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_h", "_r")


def fold_sizes(class_counts: list[tuple[object, int]], k: int = N_FOLDS) -> dict:
    """Rows of each class per fold for unshuffled stratified k-fold.

    Labels are sorted by class order; fold f takes, of each class, as many
    rows as that class has at sorted positions f, f + k, f + 2k, ...
    """
    out, start = {}, 0
    for cls, n in class_counts:
        def upto(b, f):
            return (b - 1 - f) // k + 1 if b > f else 0
        out[cls] = [upto(start + n, f) - upto(start, f) for f in range(k)]
        start += n
    return out


def stratified_folds(df: DataFrame, key: str, label: str, k: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` (0..k-1): classes in order of first appearance by key, each
    class's rows in key order cut into contiguous blocks of its fold sizes."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first")).collect()
    per = sorted(per, key=lambda r: r["first"])
    sizes = fold_sizes([(r[label], r["n"]) for r in per], k)
    ranked = positions(df, [key], groups=[label], name="_r")
    fold = None
    for cls, sz in sizes.items():
        bounds, acc = [], 0
        for s in sz:
            acc += s
            bounds.append(acc)
        expr = None
        for f, b in enumerate(bounds):
            cond = F.col("_r") <= b
            expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
        expr = expr.otherwise(F.lit(k - 1))
        cls_cond = F.col(label).isNull() if cls is None else (F.col(label) == F.lit(cls))
        fold = F.when(cls_cond, expr) if fold is None else fold.when(cls_cond, expr)
    return ranked.withColumn("fold", fold.cast("int")).drop("_r")


def undersample(df: DataFrame, key: str, label: str, seed: int, ratio: float = UNDERSAMPLE_RATIO) -> DataFrame:
    """Keep every minority row and floor(n_min / ratio) majority rows by seeded hash order.

    Raises ``ValueError`` when minority / majority already exceeds ``ratio``.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) != 2:
        raise ValueError(f"undersampling needs two classes, found {sorted(counts)}")
    (mino, n_min), (majo, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], str(kv[0])))
    if n_min / n_maj > ratio:
        raise ValueError(f"classes are already more balanced ({n_min}/{n_maj}) than {ratio}")
    m = int(n_min / ratio)
    maj = df.where(F.col(label) == F.lit(majo)).withColumn("_h", seeded_hash(seed, key))
    kept = positions(maj, ["_h", key], name="_r").where(F.col("_r") <= m).drop("_h", "_r")
    return df.where(F.col(label) == F.lit(mino)).unionByName(kept)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``weight`` = n / (2 * rows of the row's class)."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = None
    for cls, c in counts.items():
        cond = F.col(label) == F.lit(cls)
        val = F.lit(n / (2.0 * c))
        w = F.when(cond, val) if w is None else w.when(cond, val)
    return df.withColumn("weight", w)
