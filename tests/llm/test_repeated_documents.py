"""Near duplicates among rows that repeat ids and texts."""

from collections import Counter

import pytest

from riskroll.llm import near_duplicates

BASE = [f"w{i}" for i in range(60)]
A, B, C = " ".join(BASE), " ".join(["x", *BASE[1:]]), " ".join(["y", *BASE[1:]])
SCHEMA = "doc_id long, text string, id string, row int"


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_TEXTS, 2])
def test_a_row_stored_three_times(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    docs = spark.createDataFrame([(1, A, "a", 0)] * 3 + [(2, B, None, 1), (3, C, "c", 2), (4, "some other text of its own", "d", 3)], SCHEMA)
    got = Counter((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == {(1, 1, 4): 3, (2, 1, 4): 1, (3, 1, 4): 1, (4, 4, 0): 1}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == [(1, A, "a", 0), (4, "some other text of its own", "d", 3)]


def test_rows_without_an_id_and_one_id_for_two_texts(spark):
    other, lone = "an entirely different text of more words", "a text that stands alone in here"
    rows = [(None, A, "a", 0), (5, B, "b", 1), (None, lone, "c", 2), (None, lone, "d", 2), (7, other, "e", 3), (7, "short", "f", 4), (8, None, "g", 5), (9, None, "h", 6)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(5, B), (None, lone), (7, other), (7, "short"), (8, None), (9, None)])
