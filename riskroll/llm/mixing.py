"""Mix sources to target weights: whole copies for all, Pareto order sampling for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.session import cut_lineage

MOST_COPIES = 3
BIN_ROWS = 5_000  # expected rows of a bin; only the bin in which a source reaches its target is sorted
FILLS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, most: int = MOST_COPIES) -> DataFrame:
    """Share the total size among sources by weight, none above `most` times its own size.

    `sizes` has a row for each source, with source and source_size; other columns stay.  What a source can't take is shared
    among the others by weight until none is above its limit.  With sources in ascending order of limit
    over weight, those below the water level are full and the others share the rest.
    """
    room = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("full_before", F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left"))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= room, F.struct(room / F.col("weight"), "level"))).over(everything)["level"])
            .withColumn("target", F.least(room, F.col("level") * F.col("weight")))
            .drop("place", "weight", "full_before", "weight_left", "level"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Column | None = None, odds: Column | None = None, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """Choose how often each document enters a mix whose sources meet target sizes in words.

    `weights` is the weight of a source, over the columns source and place (from 1, by source name, null
    last); by default 1, 2, 3, repeating.  Each source's target is its share of all words, at most `most`
    times what it has.  Every document is taken as often as the target holds the whole source; the rest
    is a sample without replacement: documents are ranked by u / (1 - u) over their `odds` of inclusion,
    u being a fixed random number of the document, and taken in that order up to the target.  `odds` is
    over the columns id, size and source; by default sqrt(size): long documents tend to come
    first, and the short ones that are left close the gap to the target.

    Returns for every row of `docs`: `id_col`, `size` (words; null text: 0), `source` (null is a source
    of its own), `source_size`, `target` and `copies`.  Reruns agree.  Rows without any words are taken as
    often as their source is whole.  Rows that repeat an id are separate documents that are drawn alike.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = (F.col("place") - 1) % 3 + 1 if weights is None else weights
    odds = F.sqrt(F.greatest(F.col("size"), F.lit(1))) if odds is None else odds
    u = (F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    rows = cut_lineage(docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"),
                                   word_count(docs[text_col].cast("string")).alias("size"))
                       .withColumn("odds", odds).withColumn("key", u / (1 - u) / F.col("odds")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"),
                                        F.avg(1 / F.col("odds")).alias("middle")).withColumn("place", place)
    targets = (source_targets(sizes, weights, most)
               .withColumn("whole", F.when(F.col("source_size") > 0, F.least(F.lit(most), F.floor(F.col("target") / F.col("source_size") + 1e-12))).otherwise(0))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
               .withColumn("bins", F.ceil(F.col("n_rows") / BIN_ROWS)))
    targets = cut_lineage(targets)

    # A monotone map of the key to 0..1 gives bins; sums of bins find the one in which the target is reached.
    dealt = (rows.join(targets, rows.source.eqNullSafe(targets.source)).drop(targets.source)
             .withColumn("bin", F.floor(F.col("key") / (F.col("key") + F.col("middle")) * F.col("bins"))))
    bins = dealt.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (bins.withColumn("after", F.sum("words").over(upto)).withColumn("before", F.col("after") - F.col("words"))
            .select(F.col("source").alias("s"), F.col("bin").alias("b"), "before",
                    F.when(F.col("after") <= F.col("rest"), 1).when(F.col("before") >= F.col("rest"), 0).alias("all")))
    placed = dealt.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    sampled = placed.where("all is not null").withColumn("extra", F.col("all")).unionByName(_fill(placed.where("all is null")))
    return sampled.select(F.col("id").alias(id_col), "size", "source", "source_size", "target",
                          (F.col("whole") + F.col("extra")).cast("long").alias("copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """Return the rows of `docs` that the mix takes, with `copies`, how often; options as for mix_sources."""
    taken = (mix_sources(docs, id_col, text_col, source_col, **options).where("copies > 0")
             .select(F.col(id_col).alias("_i"), F.col("copies").alias("_n")).groupBy("_i").agg(F.max("_n").alias("_n")))
    return docs.join(taken, docs[id_col].eqNullSafe(taken._i)).select(*(docs[c] for c in docs.columns if c != "copies"), taken._n.alias("copies"))


def _fill(rows: DataFrame) -> DataFrame:
    """In the bin in which a source reaches its target: take rows in order while they fit.

    What one long document leaves open is filled by later rows that fit, a few times over, and at last
    by the row that comes closest.
    """
    group = Window.partitionBy("source", "bin")
    order = group.orderBy("key", "id", "size")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("rest") - F.col("before") - F.sum(F.col("size") * F.col("extra")).over(group)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("extra", F.lit(0))
    for _ in range(FILLS):
        rows = rows.withColumn("gap", gap).withColumn("open", (F.col("extra") == 0) & (F.col("size") <= F.col("gap")))
        rows = rows.withColumn("extra", F.when(F.col("open") & (F.sum(F.when(F.col("open"), F.col("size"))).over(upto) <= F.col("gap")), 1)
                               .otherwise(F.col("extra")))
    rows = rows.withColumn("gap", gap).withColumn("off", F.abs(F.col("size") - F.col("gap")))
    closest = F.min(F.when((F.col("extra") == 0) & (F.col("off") < F.col("gap")), F.struct("off", "place"))).over(group)["place"]
    return (rows.withColumn("closest", closest).withColumn("extra", F.when(F.col("place") == F.col("closest"), 1).otherwise(F.col("extra")))
            .drop("place", "gap", "open", "off", "closest"))
