"""Boosted-tree scoring models with their scaling, threshold and feature order.

A scoring model fills each feature's missing or infinite cells with its training median, scales it by
(x - median) / IQR, turns text features into one indicator per training level, and scores the result with
boosted trees.  All of it is saved as one text, so scoring after a reload is identical to scoring before.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.expressions import finite_sql, quote
from riskroll.operators import fitting, metrics, ranks
from riskroll.operators.boosting import BINS, Forest, Tree, TreeParams, grow_forests
from riskroll.session import ship_package, stored

DEFAULT_THRESHOLD = 0.35


def prep_columns(features, medians: dict, scales: dict, levels: dict | None = None) -> list[str]:
    """SQL of the fill-and-scale step, with the fitted numbers inlined.

    Numeric features become ``_x{i}``; a text feature listed in ``levels``
    becomes one 0/1 indicator per training level (unseen levels give zeros).
    """
    levels = levels or {}
    cols = []
    for i, c in enumerate(features):
        if c in levels:
            for j, lv in enumerate(levels[c]):
                lit = "'" + lv.replace("\\", "\\\\").replace("'", "\\'") + "'"
                cols.append(f"CASE WHEN {quote(c)} = {lit} THEN 1.0 ELSE 0.0 END AS `_x{i}_{j}`")
            continue
        m = medians.get(c)
        m = 0.0 if m is None else float(m)
        s = scales.get(c)
        s = 1.0 if s is None or s == 0 else float(s)
        cols.append(f"(coalesce({finite_sql(c)}, {m!r}) - {m!r}) / {s!r} AS `_x{i}`")
    return cols


def fit_prep(train: DataFrame, features) -> tuple[dict, dict]:
    """Training medians and interquartile ranges (exact) of the features."""
    rs = fitting.robust_scale_fit(train, features).collect()
    return {r["column"]: r["median"] for r in rs}, {r["column"]: r["scale"] for r in rs}


def input_columns(features, levels: dict | None = None) -> list[str]:
    """Model input columns in order: one per numeric feature, one per level of a text feature."""
    levels = levels or {}
    out = []
    for i, c in enumerate(features):
        if c in levels:
            out += [f"_x{i}_{j}" for j in range(len(levels[c]))]
        else:
            out.append(f"_x{i}")
    return out


@dataclass
class ScoringModel:
    features: list
    medians: dict
    scales: dict
    levels: dict
    forest: Forest
    threshold: float = DEFAULT_THRESHOLD

    def inputs(self, df: DataFrame) -> DataFrame:
        """Add the model's input columns."""
        return df.selectExpr("*", *prep_columns(self.features, self.medians, self.scales, self.levels))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1) and ``prediction`` (1 iff probability > threshold)."""
        ship_package(df.sparkSession)
        forest = self.forest

        @F.pandas_udf("double")
        def probability(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(forest.probability(inputs.to_numpy(dtype=float)))

        cols = [c for c in df.columns if c not in ("probability", "prediction")]
        scored = self.inputs(df.select(*cols)).select(
            *cols, probability(F.struct(*input_columns(self.features, self.levels))).alias("probability"))
        return scored.withColumn("prediction", (F.col("probability") > F.lit(float(self.threshold))).cast("int"))

    def save(self, path: str) -> None:
        """Write scaler, feature order, trees and threshold into the new folder ``path``."""
        trees = [{k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in vars(t).items()} for t in self.forest.trees]
        text = json.dumps(dict(vars(self), forest={"base": self.forest.base, "trees": trees}))
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ScoringModel":
        saved = json.loads(spark.read.text(path, wholetext=True).first()["value"])
        trees = [Tree(**{k: np.array(v) if isinstance(v, list) else v for k, v in t.items()}) for t in saved["forest"]["trees"]]
        return ScoringModel(**dict(saved, forest=Forest(saved["forest"]["base"], trees)))


def fit_scoring_models(training: list[DataFrame], features, plans: list[tuple[int, TreeParams]], label: str = "TARGET",
                       threshold: float = DEFAULT_THRESHOLD, categorical=()) -> list[ScoringModel]:
    """Fit one model for each (number of a training set, settings) of ``plans``, all in the same passes.

    Filling, scaling and bins are learnt from each training set alone.
    """
    features = list(features)
    numeric = [c for c in features if c not in set(categorical)]
    rows = stored(reduce(DataFrame.unionByName, [
        df.select(F.lit(i).alias("_set"), F.col(label).cast("int").alias("_y"), *features)
        for i, df in enumerate(training)]), "training-rows")
    found = fitting.category_levels(rows, [c for c in features if c not in numeric])
    levels = {c: [lv for lv in v if lv != "missing"] for c, v in found.items()}
    groups = ["_set", "column"]
    ranked = stored(ranks.value_ranks(ranks.to_long(rows, ["_set"], numeric), groups), "value-ranks")
    medians, scales, cuts = ([{} for _ in training] for _ in range(3))
    for r in ranks.quantiles_of_ranks(ranked, groups, [0.25, 0.5, 0.75], ["q1", "median", "q3"]).collect():
        medians[r["_set"]][r["column"]] = r["median"]
        scales[r["_set"]][r["column"]] = (r["q3"] - r["q1"]) or 1.0
    for r in ranks.bin_edges(ranked, BINS).select(*groups, "value").collect():
        cuts[r["_set"]].setdefault(r["column"], []).append(r["value"])
    edges, prepared = {}, []
    for i in range(len(training)):
        edges[i] = []
        for c in features:
            if c in levels:
                edges[i] += [np.array([0.5])] * len(levels[c])
            else:
                edges[i].append((np.sort(cuts[i].get(c, [])) - medians[i].get(c, 0.0)) / scales[i].get(c, 1.0))
        prepared.append(rows.where(F.col("_set") == i).selectExpr(
            "_set", "_y", *prep_columns(features, medians[i], scales[i], levels)))
    forests = grow_forests(reduce(DataFrame.union, prepared), input_columns(features, levels), edges, plans)
    return [ScoringModel(features, medians[s], scales[s], levels, forest, float(threshold))
            for (s, _), forest in zip(plans, forests)]


def fit_scoring_model(train: DataFrame, features, params: TreeParams | None = None, label: str = "TARGET",
                      threshold: float = DEFAULT_THRESHOLD, categorical=()) -> ScoringModel:
    """Fit filling, scaling, the levels of ``categorical`` and the boosted trees on the training rows."""
    return fit_scoring_models([train], features, [(0, params or TreeParams())], label, threshold, categorical)[0]


def fold_metrics(scored: DataFrame, label: str = "TARGET") -> dict:
    """label_auc, accuracy and gain of thresholded predictions."""
    cm = metrics.confusion_counts(scored.withColumnRenamed(label, "_y"), "_y", "prediction").first()
    tn, fp, fn, tp = cm["tn"], cm["fp"], cm["fn"], cm["tp"]
    n, pos, neg = tn + fp + fn + tp, tp + fn, tn + fp
    return {
        "label_auc": (tp / pos + tn / neg) / 2 if pos and neg else None,
        "accuracy": (tp + tn) / n if n else None,
        "gain": (10 * tp + tn) / (10 * pos + neg) if n else None,
    }


def fold_parts(data: DataFrame, fold_col: str = "fold", folds: int = 4, resample=None) -> list[tuple[DataFrame, DataFrame]]:
    """Training and held-out rows of each fold; ``resample`` is applied to training rows only."""
    parts = [(data.where(F.col(fold_col) != f), data.where(F.col(fold_col) == f)) for f in range(folds)]
    return [(resample(train) if resample else train, held) for train, held in parts]


def score_folds(fitted, parts, label: str = "TARGET") -> list[dict]:
    """One metrics dict per fold, from the fold's model on its held-out rows; folds are scored side by side."""
    def one(f):
        return dict(fold=f, **fold_metrics(fitted[f].transform(parts[f][1]), label))

    with ThreadPoolExecutor(max_workers=len(parts)) as ex:
        return list(ex.map(one, range(len(parts))))


def cross_validate(data: DataFrame, features, params: TreeParams, threshold: float = 0.5, label: str = "TARGET") -> list[dict]:
    """Fit on all folds but one, score the held-out fold; one metrics dict per fold."""
    parts = fold_parts(data)
    fitted = fit_scoring_models([train for train, _ in parts], features, [(f, params) for f in range(len(parts))], label, threshold)
    return score_folds(fitted, parts, label)
