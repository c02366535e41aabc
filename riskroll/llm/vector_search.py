"""Exact top-k search by inner product, with MaxScore bounds over integer vectors.

Each component is a query term, and a shard's values of it are that term's postings.  Per shard, a
term's contribution to a query lies between known bounds.  Terms are split by these bounds: the
essential ones are read for all rows, the others only for rows that can still reach the query's k best.
Shards are searched apart and their results merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
BATCH = 128  # queries whose essential terms are read together
FIRST_ROWS = 2_048
SHARP = 0.1  # most of a query's range of scores that non-essential terms may hold


def top_of_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Yield (query id, ids, scores) of each query's k best rows; a row with the query's id is left out.

    `ids` ascend; equal scores go to the smaller id.  Both matrices hold integers as float64 and products
    stay below 2**53, so sums are exact.
    """
    low, high = vectors.min(0), vectors.max(0)
    for start in range(0, len(queries), BATCH):
        some, some_ids = queries[start:start + BATCH], query_ids[start:start + BATCH]
        least, most = np.minimum(some * low, some * high), np.maximum(some * low, some * high)
        # A first threshold: the k-th best of a few rows, one more read in case the query itself is among them.
        seen = some @ vectors[:FIRST_ROWS].T
        enough = seen.shape[1] > k
        threshold = np.partition(seen, -k - 1, axis=1)[:, -k - 1] if enough else np.full(len(some), -np.inf)
        # Terms of narrow range are non-essential as long as, at their best, they can't lift a row with the least
        # of all others to the threshold, and as long as they leave the bound sharp.
        order = np.argsort(most - least, axis=1, kind="stable")
        gain = np.cumsum(np.take_along_axis(most - least, order, 1), 1)
        spare = np.minimum(threshold - least.sum(1), SHARP * gain[:, -1])[:, None]
        optional = np.zeros(some.shape, bool)
        np.put_along_axis(optional, order, gain < spare, 1)
        partial = np.where(optional, 0, some) @ vectors.T
        bound = partial + np.where(optional, most, 0).sum(1)[:, None]
        for q in range(len(some)):
            rows = np.flatnonzero(bound[q] >= threshold[q])
            rows = rows[ids[rows] != some_ids[q]]
            terms = np.flatnonzero(optional[q])
            score = partial[q, rows] + vectors[np.ix_(rows, terms)] @ some[q, terms]
            if len(rows) > k:
                cut = np.partition(score, -k)[-k]
                rows, score = rows[score >= cut], score[score >= cut]
            best = np.lexsort((ids[rows], -score))[:k]
            yield some_ids[q], ids[rows[best]], score[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query_id, rank, id, score): the `k` highest inner products of each query with all other rows.

    Components become floor(scale * x).  `is_query` is a condition over `id_col`.  Ranks count from 1,
    ties go to the smaller id; with fewer other rows than `k`, all are returned.  Vectors that are null
    or empty, or hold null or non-finite components, take no part, nor do rows without an id.  Of rows
    that repeat an id, the one with the smallest vector counts.  Vectors of another length than a query
    are no candidates for it.
    """
    x = vectors[vector_col]
    whole = F.size(x) > 0
    sound = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = (vectors.where(whole & sound & vectors[id_col].isNotNull())
            .select(vectors[id_col].cast("long").alias("id"), is_query.alias("asked"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("v"))
            .groupBy("id").agg(F.min(F.struct("v", "asked")).alias("row")).select("id", "row.*").withColumn("size", F.size("v")))
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def every(m: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(m - 1)))

    stored = rows.select("id", "v", "size", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asked"))
    queries = rows.where("asked").select("id", "v", "size", every(shards).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(True).alias("asked"))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asked, ids = table["asked"].to_numpy(), table["id"].to_numpy()
        matrix = table["v"].combine_chunks()
        matrix = pa.concat_arrays(matrix.chunks) if isinstance(matrix, pa.ChunkedArray) else matrix
        matrix = matrix.flatten().to_numpy().reshape(len(ids), -1)
        found = list(top_of_shard(ids[~asked], matrix[~asked], ids[asked], matrix[asked], k)) if asked.any() and not asked.all() else []
        return pa.table({
            "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
            "id": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])),
            "score": pa.array(np.concatenate([np.zeros(0), *(f[2] for f in found)]).astype(np.int64))})

    found = stored.unionByName(queries).groupBy("shard", "block", "size").applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
