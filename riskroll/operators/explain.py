"""Exact path-dependent TreeSHAP for boosted trees.

Contributions are computed in ``mapInPandas``, up to ``ROWS_AT_ONCE`` applicants at a time: the TreeSHAP
recursion of Lundberg et al. (2020, Algorithm 2) visits the same nodes in the same order for every
row, only the "which child does x follow" fractions differ, so the whole
batch moves through the recursion together as numpy vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.functions.expressions import quote
from riskroll.operators.boosting import Forest, Tree
from riskroll.session import ship_package


ROWS_AT_ONCE = 1_000  # bounds a task's memory, whatever the size of Arrow batches


def _extend(fi, zf, of, pw, ud, pz, po, pi):
    fi[ud], zf[ud], of[:, ud] = pi, pz, po
    pw[:, ud] = 1.0 if ud == 0 else 0.0
    for i in range(ud - 1, -1, -1):
        pw[:, i + 1] += po * pw[:, i] * (i + 1.0) / (ud + 1.0)
        pw[:, i] = pz * pw[:, i] * (ud - i) / (ud + 1.0)


def _unwind(fi, zf, of, pw, ud, k):
    one, zero = of[:, k].copy(), zf[k]
    nz = one != 0
    safe_one = np.where(nz, one, 1.0)
    nop = pw[:, ud].copy()
    for i in range(ud - 1, -1, -1):
        a = nop * (ud + 1.0) / ((i + 1.0) * safe_one)
        new_nop = pw[:, i] - a * zero * (ud - i) / (ud + 1.0)
        b = pw[:, i] * (ud + 1.0) / (zero * (ud - i)) if zero != 0 else np.zeros_like(nop)
        pw[:, i] = np.where(nz, a, b)
        nop = np.where(nz, new_nop, nop)
    for i in range(k, ud):
        fi[i], zf[i], of[:, i] = fi[i + 1], zf[i + 1], of[:, i + 1]


def _unwound_sum(zf, of, pw, ud, k):
    one, zero = of[:, k], zf[k]
    nz = one != 0
    safe_one = np.where(nz, one, 1.0)
    nop = pw[:, ud].copy()
    total = np.zeros(len(nop))
    for i in range(ud - 1, -1, -1):
        tmp = nop * (ud + 1.0) / ((i + 1.0) * safe_one)
        alt = (pw[:, i] / zero) / ((ud - i) / (ud + 1.0)) if zero != 0 else np.zeros_like(nop)
        total += np.where(nz, tmp, alt)
        nop = np.where(nz, pw[:, i] - tmp * zero * ((ud - i) / (ud + 1.0)), nop)
    return total


def tree_shap(tree: Tree, X: np.ndarray, phi: np.ndarray) -> None:
    """Add the path-dependent Shapley values of one tree for every row of X to phi."""
    rows = X.shape[0]
    cap = tree.depth() + 2

    def recurse(node, ud, fi, zf, of, pw, pz, po, pi):
        fi, zf, of, pw = list(fi), list(zf), of.copy(), pw.copy()
        _extend(fi, zf, of, pw, ud, pz, po, pi)
        if tree.left[node] < 0:
            for i in range(1, ud + 1):
                w = _unwound_sum(zf, of, pw, ud, i)
                phi[:, fi[i]] += w * (of[:, i] - zf[i]) * tree.value[node]
            return
        f = int(tree.feature[node])
        go_left = (X[:, f] <= tree.threshold[node]).astype(float)
        iz, io = 1.0, np.ones(rows)
        k = next((j for j in range(ud + 1) if fi[j] == f), None)
        if k is not None:
            iz, io = zf[k], of[:, k].copy()
            _unwind(fi, zf, of, pw, ud, k)
            ud -= 1
        lc, rc = int(tree.left[node]), int(tree.right[node])
        c = tree.cover[node]
        recurse(lc, ud + 1, fi, zf, of, pw, tree.cover[lc] / c * iz, io * go_left, f)
        recurse(rc, ud + 1, fi, zf, of, pw, tree.cover[rc] / c * iz, io * (1.0 - go_left), f)

    fi0 = [-1] * cap
    zf0 = [0.0] * cap
    recurse(0, 0, fi0, zf0, np.zeros((rows, cap)), np.zeros((rows, cap)), 1.0, np.ones(rows), -1)


def contributions(forest: Forest, X: np.ndarray) -> tuple[np.ndarray, float]:
    """(contributions rows x features, base value) in log-odds; a row's sum is its score's log-odds."""
    phi = np.zeros(X.shape)
    base = forest.base
    for t in forest.trees:
        part = np.zeros(X.shape)
        tree_shap(t, X, part)
        phi += t.weight * part
        base += t.weight * t.expected()
    return phi, base


def shap_long(scored_inputs: DataFrame, key: str, input_cols, feature_names, forest: Forest) -> DataFrame:
    """(key, feature, position, value, base_value) for every row and model feature.

    ``input_cols`` are the model's input columns (after fill-and-scale), in
    feature order.  The model is broadcast; only batches of rows are processed.
    """
    spark = scored_inputs.sparkSession
    ship_package(spark)
    names = list(feature_names)
    cols = list(input_cols)
    bc = spark.sparkContext.broadcast(forest)

    def run(batches):
        model = bc.value
        for pdf in (batch[low:low + ROWS_AT_ONCE] for batch in batches for low in range(0, len(batch), ROWS_AT_ONCE)):
            phi, base = contributions(model, pdf[cols].to_numpy(dtype=float))
            n, m = phi.shape
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), m),
                "feature": np.tile(np.array(names, dtype=object), n),
                "position": np.tile(np.arange(1, m + 1, dtype=np.int32), n),
                "value": phi.reshape(-1),
                "base_value": np.full(n * m, base),
            })

    schema = f"{key} long, feature string, position int, value double, base_value double"
    return scored_inputs.select(key, *cols).mapInPandas(run, schema)


def rank_positive(long: DataFrame, key: str, name: str = "rank") -> DataFrame:
    """Rows with value > 0, ranked per key by value descending, ties by feature position."""
    w = Window.partitionBy(key).orderBy(F.col("value").desc(), F.col("position"))
    return long.where(F.col("value") > 0).withColumn(name, F.row_number().over(w).cast("int"))


def payloads(long: DataFrame, key: str) -> DataFrame:
    """Per key one JSON text: [values in feature order, names, [[name, value], ...] by rank].

    All three parts come from one grouping, since contributions cost far more than anything done with them.
    Rows without a key share a text, which has no ranked pairs.
    """
    grouped = long.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("position", "feature", "value"))).alias("_a"))
    ranked = F.expr(
        f"array_sort(transform(filter(_a, s -> s.value > 0 AND {quote(key)} IS NOT NULL), "
        "s -> named_struct('below', -s.value, 'position', s.position, 'feature', s.feature, 'value', s.value)))")
    pair = F.expr(
        "transform(_p, s -> concat('[', substring(to_json(array(s.feature)), 2, "
        "length(to_json(array(s.feature))) - 2), ',', CAST(s.value AS STRING), ']'))")
    values = F.to_json(F.transform("_a", lambda s: s["value"]))
    names = F.to_json(F.transform("_a", lambda s: s["feature"]))
    text = F.concat(F.lit("["), values, F.lit(","), names, F.lit(",["), F.array_join(pair, ","), F.lit("]]"))
    return grouped.withColumn("_p", ranked).select(key, text.alias("payload"))
