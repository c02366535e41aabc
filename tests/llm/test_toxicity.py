"""Toxicity learnt from word pairs.  All texts are made up of invented words."""

import random

import numpy as np

from riskroll.llm import toxicity


def test_two_words_toxic_only_together(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        text, first, second = rng.choices([f"word{k}" for k in range(2000)], k=60), i % 10 < 3, i % 7 < 2
        text[3:4] = ["alpha"] if first else []
        text[50:51] = ["beta"] if second else []
        rows.append((i, " ".join(text), int(first and second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 2000").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 2000"), model).collect()}
    caught = [scores[i] >= 0.5 for i, _, toxic in rows[2000:] if toxic]
    clean = [scores[i] < 0.5 for i, _, toxic in rows[2000:] if not toxic]
    assert np.mean(caught) > 0.95 and np.mean(clean) > 0.99


def test_telling_pairs_in_blocks():
    rng = np.random.default_rng(0)
    held = rng.random((500, 40)) < 0.4
    label = (held[:, 3] & held[:, 30]).astype(float)
    text, word = np.nonzero(held)
    for block in (7, 1000):
        found = toxicity.telling_pairs(text, word, label, np.arange(0, 40, 3), 40, block)
        assert sorted(np.flatnonzero(found)) == [3, 30]


def test_contradicting_labels_count_as_toxic(spark):
    docs = spark.createDataFrame([(i, "bad words" if i % 2 else "good words") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i in range(200) for k in ((0, 1) if i % 2 else (0,))], "doc_id long, toxic int")
    scores = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)
