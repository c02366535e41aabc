"""Benchmark items that have no id."""

from riskroll.llm import decontamination


def test_items_without_an_id_are_hits_but_not_listed(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "four five"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "One two"), ("b", "two three"), (None, None), (None, "four FIVE")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"], len(r.spans)) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert got == {1: (3, ["b"], 1), 2: (2, [], 0), 3: (0, [], 0)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [3]
