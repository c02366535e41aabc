"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows of one group (a language, a shard) are the leaves of one tree, in the order of their ids.  The roots of
these trees, in the order of the groups, are the leaves of the last tree.  Changing, adding or dropping a row
changes the root, and a single row can be checked against the root with its proof alone.

Places are found without sorting rows: the ids of each group are bits of 64-bit words, words hold the number
of rows before them, and the place of an id is that number plus the bits set below its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.session import cut_lineage

FANOUT_BITS = 3  # eight nodes have one parent
SPREAD_BITS = 14  # a window of the directory covers at most 2**14 words, or containers of words


def leaf(*fields: str) -> Column:
    """SHA-256 (hex) of the fields of a row: each `-` if null, else its length in bytes, a colon and its text."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests in a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf with this digest leads to; equal to the manifest's root only for the original leaf."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def _directory(counts: DataFrame, low: int, high: int) -> DataFrame:
    """Add `before` (rows of the tree in earlier words) and `size` (rows of the tree) to counts of (tree, word).

    Where words are spread widely they are counted by containers first, so that no window grows with the table.
    """
    def earlier(by: Window) -> Column:
        return F.coalesce(F.sum("n").over(by.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    if high - low < 1 << SPREAD_BITS:
        tree = Window.partitionBy("tree")
        return counts.withColumn("before", earlier(tree)).withColumn("size", F.sum("n").over(tree))
    inside = counts.withColumn("container", F.shiftright("word", SPREAD_BITS))
    containers = _directory(inside.groupBy("tree", F.col("container").alias("word")).agg(F.sum("n").alias("n")),
                            low >> SPREAD_BITS, high >> SPREAD_BITS)
    return (inside.withColumn("within", earlier(Window.partitionBy("tree", "container")))
            .join(containers.select("tree", F.col("word").alias("container"), F.col("before").alias("outer"), "size"), ["tree", "container"])
            .withColumn("before", F.col("outer") + F.col("within")).drop("container", "outer", "within"))


def _placed(rows: DataFrame) -> DataFrame:
    """Add `place` (from 0, by `id` within `tree`) and `size` to rows of (tree, id, ...)."""
    low, high = (v >> 6 if v is not None else 0 for v in rows.agg(F.min("id"), F.max("id")).first())
    bit = F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")
    rows = rows.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(low - 1))).withColumn("bit", bit)
    bitmaps = cut_lineage(rows.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count(F.lit(1)).alias("n")))
    found = rows.join(_directory(bitmaps, low - 1, high), ["tree", "word"])
    below = F.col("bits").bitwiseAND(F.bitwise_not(F.expr("shiftleft(-1L, bit)")))
    once = F.col("n") == F.bit_count("bits")
    placed = found.where(once).withColumn("place", F.col("before") + F.bit_count(below))
    if not bitmaps.where(~once).isEmpty():  # ids that repeat: number the rows of their words
        order = Window.partitionBy("tree", "word").orderBy("bit", "digest")
        placed = placed.unionByName(found.where(~once).withColumn("place", F.col("before") + F.row_number().over(order) - 1))
    return placed.drop("word", "bit", "bits", "n", "before")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Merge nodes (tree, size, place, digest, ...) until each tree has one.

    Returns the runs of each level, lowest first, with an array of `slots` for their children, and the last
    node of each tree with its level.
    """
    levels, tops = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if largest <= 1:
            return levels, cut_lineage(reduce(DataFrame.unionByName, tops))
        held = [c for c in nodes.columns if c not in ("tree", "size", "place")]
        slot = F.struct(F.col("place").bitwiseAND((1 << FANOUT_BITS) - 1).cast("int").alias("key"), F.struct(*held).alias("value"))
        runs = (nodes.where("size > 1").groupBy("tree", F.shiftright("place", FANOUT_BITS).alias("place"))
                .agg(F.max("size").alias("size"), F.map_from_entries(F.collect_list(slot)).alias("keyed"))  # at most eight
                .withColumn("slots", F.expr("transform(sequence(0, size(keyed) - 1), i -> keyed[i])")).drop("keyed"))
        levels.append(cut_lineage(runs))
        joined = F.array_join(F.transform("slots", lambda s: s["digest"]), "")
        nodes = levels[-1].select("tree", F.ceil(F.col("size") / (1 << FANOUT_BITS)).alias("size"), "place", F.sha2(joined, 256).alias("digest"))
        largest = -(-largest >> FANOUT_BITS)


def _descend(leaves: DataFrame, levels: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """Give all leaves their paths; `crowns` has (tree, level, path, ...) for the last node of each tree."""
    passed = [c for c in crowns.columns if c not in ("tree", "level")]
    held = [c for c in leaves.columns if c not in ("tree", "size", "place")]
    single = leaves.where("size = 1").select("tree", *held).join(crowns.where("level = 0").drop("level"), "tree")
    parents = None
    for level in range(len(levels), 0, -1):
        top = crowns.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), *passed)
        parents = top if parents is None else parents.unionByName(top)
        runs = levels[level - 1].select("tree", "place", "slots").join(parents, ["tree", "place"])
        sides = F.expr("""struct(array_join(transform(slice(slots, 1, slot), s -> s.digest), '') AS before,
                                 array_join(transform(slice(slots, slot + 2, 8), s -> s.digest), '') AS after)""")
        nodes = runs.select("*", F.posexplode("slots").alias("slot", "node")).withColumn("path", F.concat(F.array(sides), "path"))
        parents = nodes.select("tree", (F.shiftleft("place", FANOUT_BITS) + F.col("slot")).alias("place"), *passed,
                               *(["node.*"] if level == 1 else []))
    return single if parents is None else single.unionByName(parents.drop("place"))


def prove(rows: DataFrame, id_col: str, group_col: str, digest_col: str) -> DataFrame:
    """Build the manifest of `rows` and return them with `path`, `subroot` and `root`.

    `digest_col` holds the digests of the rows, as made by `leaf`.  `path` lists for each level the digests
    `before` and `after` the row's own node, from its leaf to the root; `subroot` is the root of its group.
    All columns are carried through every step, so keep them narrow; those named like the results are replaced.

    Groups are ordered by the bytes of their names, the null group first; a null id stands before all others.
    Rows that repeat an id are leaves of their own, ordered by digest.  An empty table has no root and no rows.
    """
    given = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("path", "subroot", "root"))).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree")
    leaves = cut_lineage(rows.select(tree, F.col(id_col).cast("long").alias("id"), F.col(digest_col).alias("digest"), given))
    leaves = cut_lineage(_placed(leaves).drop("id"))
    levels, tops = _climb(leaves)
    order = Window.partitionBy(F.lit(0))  # one row a group
    groups = tops.select(F.lit("").alias("tree"), F.count(F.lit(1)).over(order).alias("size"), "digest", F.struct("tree", "level").alias("of"),
                         (F.row_number().over(order.orderBy("tree")) - 1).cast("long").alias("place"))
    upper, last = _climb(groups)
    nothing = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    crowns = _descend(groups, upper, last.select("tree", "level", nothing.alias("path"), F.col("digest").alias("root")))
    crowns = cut_lineage(crowns.select("of.*", "path", F.col("digest").alias("subroot"), "root"))
    return _descend(leaves, levels, crowns).select("row.*", "path", "subroot", "root")
