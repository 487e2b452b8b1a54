"""Exact top-k search by inner product, with a k-d tree per shard of vectors.

Each shard of candidate vectors builds a tree by median splits; every leaf keeps the tight bounding box
of its vectors. A query's inner product with anything inside a box is at most the sum, over the
components, of the larger product with the box's two sides. A query visits leaves from the highest
bound down and stops when the next bound is below its k-th best score so far. The k-th best score over a
sample of candidates, a lower limit of the final one, is carried into every shard to begin with.

Queries and candidates meet in cells of one shard and one block of queries, both of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 512
#: Candidates of the first, limiting look.
SAMPLE_VECTORS = 2_048
FOUND = "query_id bigint, vec_id bigint, score bigint"


def leaves(vectors: np.ndarray, rows: np.ndarray | None = None) -> list[np.ndarray]:
    """Rows of each leaf of a k-d tree: median splits along the widest component."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF_VECTORS:
        return [rows] if len(rows) else []
    part = vectors[rows]
    order = rows[np.argpartition(part[:, np.argmax(np.ptp(part, axis=0))], len(rows) // 2)]
    return leaves(vectors, order[:len(rows) // 2]) + leaves(vectors, order[len(rows) // 2:])


def _exact(vectors: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as floats where every sum of products is exact in them, else as integers."""
    top = float(np.abs(vectors).max(initial=0)) * float(np.abs(other).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if top < 2 ** 53 else np.int64
    return vectors.astype(kind), other.astype(kind)


def search(queries: np.ndarray, names: np.ndarray, floors: np.ndarray, vectors: np.ndarray,
           ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per query row its up to ``k`` best ids and scores, none below the query's floor."""
    queries, vectors = _exact(queries, vectors)
    parts = leaves(vectors)
    low, high = (np.stack([side(vectors[rows], axis=0) for rows in parts]) for side in (np.min, np.max))
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = positive @ high.T + negative @ low.T
    parts = [(vectors[rows], ids[rows]) for rows in parts]
    found = []
    for row, query in enumerate(queries):
        best_scores, best_ids, limit = np.zeros(0), np.zeros(0, np.int64), floors[row]
        for leaf in np.argsort(-bounds[row]).tolist():
            if bounds[row, leaf] < limit:
                break
            block, block_ids = parts[leaf]
            scores = block @ query
            near = (scores >= limit) & (block_ids != names[row])
            if not near.any():
                continue
            best_scores = np.concatenate((best_scores, scores[near]))
            best_ids = np.concatenate((best_ids, block_ids[near]))
            order = np.lexsort((best_ids, -best_scores))[:k]
            best_scores, best_ids = best_scores[order], best_ids[order]
            if len(order) == k:
                limit = max(limit, best_scores[-1])
        found.append((row, best_ids, best_scores))
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
          k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row.

    Components are taken as floor(scale * x), so scores are exact integers. Returns query_id, rank from
    1, vec_id and score; ties go to the smaller id. Vectors that are NULL, empty or hold NULL, infinite or
    NaN components take no part, nor do NULL keys; vectors of different lengths are never compared. A
    key is taken as one vector: its own repeats are no results, and of a repeated query key the smallest
    vector asks. A repeated candidate counts each time.
    """
    finite = F.forall("x", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = vectors.select(F.col(key).cast("long").alias("vec_id"), is_query.alias("is_query"),
                           F.col(vector).alias("x")).where("vec_id is not null and size(x) > 0").where(finite)
    whole = stored(whole.select("vec_id", "is_query", F.size("x").alias("dim"), F.transform(
        "x", lambda v: F.floor(v.cast("double") * scale)).alias("x")))
    count, asked = whole.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(count / SHARD_VECTORS)), max(1, math.ceil(asked / BLOCK_QUERIES))
    spread = F.xxhash64("vec_id", "x")
    queries = whole.where("is_query").groupBy("dim", "vec_id").agg(F.min("x").alias("x")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def cells(floors: DataFrame, candidates: DataFrame, parts: int) -> DataFrame:
        sought = floors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        offered = candidates.select("dim", "vec_id", "x", F.pmod(spread, F.lit(parts)).cast("int").alias("shard"),
                                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

        def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if left.empty or right.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            names = left["vec_id"].to_numpy()
            found = search(_matrix(left["x"]), names, left["floor"].to_numpy(float), _matrix(right["x"]),
                           right["vec_id"].to_numpy(), k)
            return pd.DataFrame({
                "query_id": np.repeat(names, [len(ids) for _, ids, _ in found]),
                "vec_id": np.concatenate([ids for _, ids, _ in found]).astype(np.int64),
                "score": np.concatenate([scores for _, _, scores in found]).astype(np.int64)})

        keys = ["dim", "shard", "block"]
        # Both sides come from one table; new column identities keep Spark from mixing them up.
        sought, offered = (side.toDF(*side.columns) for side in (sought, offered))
        return sought.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(meet, FOUND)

    open_ = queries.withColumn("floor", F.lit(float("-inf")))
    # The share of candidates seen first only sets a limit; every candidate is searched afterwards.
    sample = whole.where(F.pmod(spread, F.lit(max(1, count // SAMPLE_VECTORS))) == 0)
    first = cells(open_, sample, 1).groupBy("query_id").agg(
        F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    floors = queries.join(first.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").select(
        "dim", "vec_id", "x", "block", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("floor"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cells(floors, whole, shards).withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
