"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Texts with the same words are one class from the start.  MinHash bands bring possible partners into
common groups; inside a group, pairs are compared a few MinHash values at a time and dropped as soon as
the posterior probability of reaching the threshold falls below a tolerance.  What is left is verified
on the full shingle sets.  Links are counted where they are found and only a spanning forest of them
leaves a task, so groups with very many near copies cost no quadratic output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm import words
from riskroll.llm.graphs import connected_components
from riskroll.session import cut_lineage

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5  # a pair at 0.8 shares no band with probability (1 - 0.8**5)**24, under 1 in 10,000
COMPARED = 64  # MinHash values for the comparison in steps of STEP
STEP = 16
TOLERANCE = 1e-6
BLOCK_TEXTS, BLOCK_SHINGLES = 1500, 1_000_000  # a task compares at most two such blocks


def least_matches(threshold: float, tolerance: float, step: int, total: int) -> list[int]:
    """After each `step` compared values: the fewest matches that keep a pair.

    With a uniform prior, m matches of n give the similarity the posterior Beta(m + 1, n - m + 1).
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(step, total + 1, step):
        for m in range(n + 1):
            density = np.exp(m * np.log(x) + (n - m) * np.log1p(-x) - (m * np.log(max(m, 1) / n) + (n - m) * np.log(max(n - m, 1) / n)))
            if density[x >= threshold].sum() / density.sum() >= tolerance:
                out.append(m)
                break
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mixers = np.random.default_rng(7).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for first, data, offsets in words.blocks(batch.column(1)):
            n = len(offsets) - 1
            keys, _ = words.text_keys(data, offsets)
            hashes, bounds = words.shingles(data, offsets, SHINGLE)
            values = words.minhashes(hashes, bounds, BANDS * ROWS).astype(np.uint64)
            bands = words.mix((words.mix(values + np.uint64(1)) * mixers).reshape(n, BANDS, ROWS).sum(2, dtype=np.uint64)
                              + np.arange(BANDS, dtype=np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), batch.column(2).slice(first, n), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array(np.diff(bounds)), lists],
                names=["id", "spelling", "k1", "k2", "n_shingles", "bands"])


def _survivors(sign: np.ndarray, size: np.ndarray, side: np.ndarray | None, threshold: float, least: list[int]):
    """Pairs (i < j) that the MinHash values leave, a row of pairs at a time."""
    order = np.argsort(size, kind="stable")
    size, sign = size[order], sign[order]
    until = np.searchsorted(size, np.floor(size / threshold + 1e-9), "right")  # larger ones can't reach the threshold
    for i in range(len(size)):
        j = np.arange(i + 1, until[i])
        if side is not None:
            j = j[side[order[j]] != side[order[i]]]
        same = np.zeros(len(j), np.int32)
        for s, need in enumerate(least):
            if not len(j):
                break
            same += (sign[j, s * STEP:(s + 1) * STEP] == sign[i, s * STEP:(s + 1) * STEP]).sum(1)
            keep = same >= need
            j, same = j[keep], same[keep]
        if len(j):
            yield order[i], order[j]


def _links(table: pa.Table, threshold: float, least: list[int]) -> pa.Table:
    """Links among the texts of one task, which holds whole groups or two blocks of one large group."""
    table = table.sort_by([("component", "ascending"), ("id", "ascending")])
    text = pa.concat_arrays(table["text"].chunks)
    ids, copies, group, block, one, two = (
        table[c].to_numpy() for c in ("id", "copies", "component", "block", "one", "two"))
    sets, signs = [], []
    for _, data, offsets in words.blocks(text):
        hashes, bounds = words.shingles(data, offsets, SHINGLE)
        signs.append(words.minhashes(hashes, bounds, COMPARED, seed=2))
        sets += [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(len(bounds) - 1)]
    size, sign = np.array([len(s) for s in sets]), np.concatenate(signs)
    linked, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    cuts = np.flatnonzero(np.diff(group)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(ids)], strict=True):
        code = np.unique(np.concatenate(sets[lo:hi]), return_inverse=True)[1]
        ends = np.concatenate([[0], np.cumsum(size[lo:hi])])
        own = np.zeros(int(code.max(initial=-1)) + 1, np.int32)
        side = block[lo:hi] if one[lo] != two[lo] else None  # two blocks: each was compared within itself elsewhere
        for i, js in _survivors(sign[lo:hi], size[lo:hi], side, threshold, least):
            own[code[ends[i]:ends[i + 1]]] = 1
            for part in np.array_split(js, len(js) // 256 + 1):
                n = size[lo + part]
                at = np.repeat(ends[part] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                both = np.add.reduceat(own[code[at]], np.concatenate([[0], np.cumsum(n)[:-1]]))
                hit = lo + part[both >= threshold * (n + size[lo + i] - both) - 1e-9]
                linked[hit] += copies[lo + i]
                linked[lo + i] += copies[hit].sum()
                for j in hit:
                    a, b = root(j), root(lo + i)
                    parent[a] = b
            own[code[ends[i]:ends[i + 1]]] = 0
    roots = np.array([root(i) for i in range(len(ids))], np.int64)
    return pa.table({"id": ids, "links": linked, "root": ids[roots]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of `threshold` (0.8) or more.

    Returns one row per row of `docs`: `id_col`, `class_id` (the smallest id that the row is linked to,
    directly or through others; its own if none), `text_id` (the smallest id with the same words) and
    `n_links` (other rows that the row itself reaches the threshold with, repeated rows included).  A text
    of one to four words is one shingle.  Null texts and texts without words link to nothing.  Ids are
    integers; rows without one get no class; different texts with the same id count as one node of the
    graph.  Other columns of `docs` are neither read nor returned.
    """
    classes = _classes(docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")), threshold)
    return classes.select(F.col("id").alias(id_col), "class_id", "text_id", "n_links")


def _classes(narrow: DataFrame, threshold: float) -> DataFrame:
    """The result of near_duplicates for the columns id and text, with `spelling`, a hash of the whole text."""
    narrow = narrow.withColumn("spelling", F.xxhash64("text"))
    signed = cut_lineage(narrow.mapInArrow(_signatures, "id long, spelling long, k1 long, k2 long, n_shingles long, bands array<long>"))
    texts = (signed.where("n_shingles > 0").groupBy("k1", "k2")
             .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "spelling"))).alias("first"),
                  F.count("*").alias("copies"), F.min("n_shingles").alias("n_shingles")))
    texts = cut_lineage(texts.select("k1", "k2", F.col("first.id").alias("text_id"), F.col("first.spelling").alias("spelling"), "copies", "n_shingles"))

    # Texts in a common band hang on the band's smallest id; groups are the connected components of that.
    bands = (signed.where("n_shingles > 0 and id is not null")
             .join(texts.select("k1", "k2", F.col("text_id").alias("id")), ["k1", "k2", "id"], "left_semi")
             .select("id", F.explode("bands").alias("band")))
    heads = bands.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    groups = cut_lineage(connected_components(
        bands.join(heads, "band").select(F.col("id").alias("a"), F.col("head").alias("b"))))

    found = cut_lineage(_verified(narrow, texts, groups, threshold))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (texts.join(classes, texts.text_id == classes.node, "left").join(links, texts.text_id == links.id, "left")
             .select("k1", "k2", "text_id", F.coalesce("component", "text_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("id", "spelling", "k1", "k2").join(named, ["k1", "k2"], "left")
            .select("id", "spelling", F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("text_id", "id").alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _verified(narrow: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Deal the groups out to tasks of bounded size and verify links there.

    Small groups share a task; a large one is cut into blocks, and each two blocks meet in a task.
    """
    member = (groups.join(texts, groups.node == texts.text_id)
              .select(F.col("node").alias("id"), "spelling", "component", "copies", "n_shingles"))
    sizes = member.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    tasks = int(total // BLOCK_SHINGLES) * 2 + 8
    sizes = sizes.select("component", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("total") / BLOCK_SHINGLES)).alias("blocks"))
    # One row for each text, though rows that repeat both id and text are found several times.
    dealt = member.join(sizes, "component").join(narrow, ["id", "spelling"]).dropDuplicates(["id", "spelling"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", "one", "two"))
    rows = dealt.select("id", "component", "copies", "block", "one", "two", "text", task.alias("task"))
    least = least_matches(threshold, TOLERANCE, STEP, COMPARED)
    return rows.groupBy("task").applyInArrow(lambda t: _links(t, threshold, least), "id long, links long, root long")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Return one row of each class of near duplicates, the one with the smallest id, all columns as they are.

    Of rows that repeat both id and text one stays; different texts with the same id both stay if their
    class keeps that id.  Rows without an id are told apart by their text and stay only if no row with an
    id is in their class.
    """
    text = docs[text_col].cast("string")
    # Ids made from texts lie above all others, so that rows with an id of their own go first.
    key = F.coalesce(docs[id_col].cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))
    found = cut_lineage(_classes(docs.select(key.alias("id"), text.alias("text")), threshold).select("id", "spelling", "class_id"))
    gone = found.where("id <> class_id").select(F.col("id").alias("_gone")).distinct()
    repeated = found.where("id = class_id").groupBy("id", "spelling").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    if repeated.isEmpty():
        return docs.join(gone, key == gone["_gone"], "left_anti")
    kept = (docs.select(key.alias("id"), F.xxhash64(text).alias("spelling"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
            .join(gone, F.col("id") == F.col("_gone"), "left_anti"))
    once = kept.join(repeated, ["id", "spelling"], "left_anti")
    return once.unionByName(kept.join(repeated, ["id", "spelling"], "left_semi").dropDuplicates(["id", "spelling"])).select("row.*")
