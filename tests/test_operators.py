"""Operators without a SQL statement, checked against brute-force recomputation
on small rows built here (all values are made up for the tests)."""

import numpy as np
import pandas as pd
import pytest

from riskroll.operators import  ranks, sampling


def test_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 5000, size=20000)]  # one group holds most rows
    rows += [("small", float(v)) for v in [1.0, 2.0, 2.0, 10.0]]
    rows += [("one", 5.0), ("gaps", None), ("gaps", float("nan")), ("gaps", 7.0), ("gaps", -1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    long = ranks.to_long(df, ["g"], ["v"])
    got = {r["g"]: r for r in ranks.quantiles(long, ["g", "column"], [0.25, 0.5, 0.99], ["q1", "med", "p99"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        vals = part["v"].to_numpy()
        assert got[g]["n"] == len(vals)
        for name, q in (("q1", 0.25), ("med", 0.5), ("p99", 0.99)):
            assert got[g][name] == pytest.approx(np.quantile(vals, q))


def test_undersample_keeps_minority_and_exact_majority(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, label int")
    out = sampling.undersample(df, "id", "label", seed=5, ratio=0.66).toPandas()
    assert (out.label == 1).sum() == 100
    assert (out.label == 0).sum() == int(100 / 0.66)
    assert out.id.is_unique
    again = sampling.undersample(df, "id", "label", seed=5, ratio=0.66).toPandas()
    assert sorted(out.id) == sorted(again.id)


def test_split_puts_one_fifth_rounded_up_in_test(spark):
    df = spark.range(1003).withColumnRenamed("id", "k")
    out = sampling.split_train_test(df, "k", seed=1).groupBy("split").count().toPandas()
    counts = dict(zip(out.split, out["count"]))
    assert counts["test"] == -(-1003 // 5)
    assert counts["train"] == 1003 - counts["test"]


def test_medians_spread_a_hot_group_by_value(spark):
    from riskroll.operators import ranks

    # Two thirds of the rows belong to one group; whatever tasks rank, no step may gather rows by group alone.
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, id, -1) AS k", "'v' AS column", "CAST(id * id % 10007 AS DOUBLE) - 5000 AS value")
    out = ranks.medians(df, ["k", "column"])
    want = df.toPandas().groupby("k").value.median()
    assert {r.k: r.median for r in out.collect()} == want.to_dict()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dealt = ranks.value_ranks(df, ["k", "column"]).where("k = -1").selectExpr("spark_partition_id() AS p").groupBy("p").count().toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(dealt) > 4 and dealt["count"].max() < dealt["count"].sum() / 2


def test_counted_values_after_filling(spark):
    from riskroll.operators import fitting, ranks

    df = spark.createDataFrame([(1.0, 5), (3.0, 5), (float("inf"), None), (None, 7), (-0.0, 7), (0.0, 7)], "a double, b int")
    counts = ranks.value_counts(df, ["a", "b"])
    assert {tuple(r) for r in counts.collect()} == {("a", 0.0, 2), ("a", 1.0, 1), ("a", 3.0, 1), ("b", 5.0, 2), ("b", 7.0, 3)}
    medians = fitting.median_of_counts(counts, ["a", "b"], df.count()).collect()
    assert {tuple(r) for r in fitting.filled_counts(counts, medians).collect()} == {
        ("a", 0.0, 2), ("a", 0.5, 2), ("a", 1.0, 1), ("a", 3.0, 1), ("b", 5.0, 2), ("b", 7.0, 4)}
