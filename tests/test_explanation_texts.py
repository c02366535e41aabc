"""Explanations as JSON texts: what they hold, and how often contributions are computed for them."""

import json

import pandas as pd

from riskroll.operators.explain import payloads

SCHEMA = "id long, feature string, position int, value double, base_value double"


def test_texts_rank_positive_contributions(spark):
    rows = [(1, 'a "b"', 1, 0.5, 0.0), (1, "c", 2, -1.0, 0.0), (1, "d", 3, 2.0, 0.0), (1, "e", 4, 0.5, 0.0), (2, "c", 2, 0.0, 0.0), (2, "d", 3, -3.0, 0.0)]
    got = {r["id"]: json.loads(r["payload"]) for r in payloads(spark.createDataFrame(rows, SCHEMA), "id").collect()}
    assert got == {1: [[0.5, -1.0, 2.0, 0.5], ['a "b"', "c", "d", "e"], [["d", 2.0], ['a "b"', 0.5], ["e", 0.5]]],
                   2: [[0.0, -3.0], ["c", "d"], []]}


def test_contributions_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def contributions(batches):
        for batch in batches:
            computed.add(len(batch))
            yield pd.DataFrame({"id": batch["id"], "feature": "a", "position": 1, "value": 1.0, "base_value": 0.0})

    assert len(payloads(spark.range(10).mapInPandas(contributions, SCHEMA), "id").collect()) == 10
    assert computed.value == 10
