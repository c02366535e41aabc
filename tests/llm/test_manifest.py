"""The dataset manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskroll.llm import manifest

ROWS = "doc_id long, text string, lang string, tree string, path int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    """The root, and for each leaf its siblings (before, after) level by level."""
    nodes, under, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for held in under[i]:
                    paths[held].append(("".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)))
        under = [[held for i in run for held in under[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(*r[:3])))
    built = [(sorted(groups[g]), *tree([x[2] for x in sorted(groups[g])])) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    root, upper = tree([b[1] for b in built])
    return sorted((x[2], path + up, top, root) for (leaves, top, paths), up in zip(built, upper) for x, path in zip(leaves, paths))


def rows():
    """Dense, sparse, negative, null and repeated ids; groups of 0, 1, 2, 9 and 600 rows; clashing column names."""
    ids = [*range(600), -5, -(2**62), 2**62, 10**12, None, None, 7, 7, 7, 64, 64]
    out = [(i, f"text Ä {i}", "en", "x", 1) for i in ids]
    out += [(i * 10**15, None if i % 2 else "", "ä", None, 2) for i in range(9)]
    return out + [(3, "lone", None, "x", 3), (5, "a", "de", "x", 4), (1, "b", "de", "x", 4), (8, "c", "", "x", 5)]


@pytest.mark.parametrize("some", [rows(), rows()[-1:], rows()[:8], rows()[:65]])
def test_every_proof(spark, some):
    df = spark.createDataFrame(some, ROWS).withColumn("digest", manifest.leaf("doc_id", "text", "lang"))
    proved = manifest.prove(df, "doc_id", "lang", "digest").withColumn("folded", manifest.folded(F.col("digest"), F.col("path")))
    assert proved.columns == ["doc_id", "text", "lang", "tree", "digest", "path", "subroot", "root", "folded"]
    got = proved.collect()
    assert sorted((r.digest, [tuple(s) for s in r.path], r.subroot, r.root) for r in got) == expected(some)
    assert all(r.folded == r.root for r in got)


def test_changed_rows_are_found_out(spark):
    df = spark.createDataFrame(rows(), ROWS).withColumn("digest", manifest.leaf("doc_id", "text", "lang"))
    other = F.when(F.col("doc_id") % 3 == 0, F.sha2("digest", 256)).otherwise(F.col("digest"))
    for r in manifest.prove(df, "doc_id", "lang", "digest").select("doc_id", "root", manifest.folded(other, F.col("path")).alias("folded")).collect():
        assert (r.folded != r.root) == (r.doc_id is not None and r.doc_id % 3 == 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], ROWS).withColumn("digest", F.col("text"))
    assert manifest.prove(empty, "doc_id", "lang", "digest").collect() == []
