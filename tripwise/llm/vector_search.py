"""Exact top-k search by inner product, with vectors grouped by length.

Queries and candidates are dealt out in blocks, and every query block meets
every candidate block once. Within a block, candidates are sorted by length
and taken in buckets, longest first. A query's k-th best score so far, divided
by both lengths, is the cosine that a bucket's vectors must reach. Above 1, no
vector of this bucket or a later one can; if it is high, a few large
coordinates of the query rule out most of the bucket; the rest is multiplied out.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripwise.llm.staging import staged
from tripwise.sources.tables import read_table

#: Most queries and candidates that meet in one task, and candidates in a bucket.
QUERY_BLOCK, CANDIDATE_BLOCK, BUCKET = 8192, 32768, 1024
#: Blocks that a small table is still cut into.
LEAST_BLOCKS = 12
#: Local cosine from which coordinates prune, and how many are used.
HIGH_COSINE, COORDINATES = 0.6, 4


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, v, dims) with each component x as floor(256 * x).

    Vectors that are NULL, empty, or hold a NULL or non-finite component are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (
        vectors.filter(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
        .select("vec_id", F.transform(x, lambda c: F.floor(c * 256.0)).alias("v"))
        .withColumn("dims", F.size("v"))
    )


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates for each query as (query row, id, score); ties go to smaller ids."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    own = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    if lengths.max(initial=0) * own.max(initial=0) >= 2**52:
        return _best_of_large_numbers(query_ids, queries, ids, vectors, k)
    # Sums of products stay below 2**53, so doubles hold them exactly.
    n = len(queries)
    best = np.full((n, k), -np.inf)
    best_ids = np.full((n, k), np.iinfo(np.int64).max)
    largest = np.argsort(-np.abs(queries), axis=1)[:, :COORDINATES]
    for at in range(0, len(ids), BUCKET):
        part = slice(at, at + BUCKET)
        reach = own * lengths[at]
        # A hair below the exact cosine, so that rounding never prunes a tie.
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(reach > 0, best[:, -1] / reach, np.where(best[:, -1] > 0, np.inf, -np.inf)) - 1e-9
        alive = np.flatnonzero(needed <= 1)
        if not len(alive):
            continue
        high = needed[alive] >= HIGH_COSINE
        wide = alive[~high]
        found = []
        if len(wide):
            score = queries[wide].astype(np.float64) @ vectors[part].astype(np.float64).T
            found.append((wide, np.broadcast_to(ids[part], score.shape), score))
        for q in alive[high]:
            # |q'||p'| bounds what the other coordinates can add.
            focus = largest[q]
            chosen = vectors[part][:, focus].astype(np.float64)
            seen = chosen @ queries[q, focus].astype(np.float64)
            rest = np.sqrt(np.maximum(lengths[part] ** 2 - (chosen**2).sum(axis=1), 0)) * np.sqrt(
                max(own[q] ** 2 - (queries[q, focus].astype(np.float64) ** 2).sum(), 0)
            )
            left = np.flatnonzero(seen + rest >= best[q, -1] - 1e-6 * (1 + abs(best[q, -1])))
            if len(left):
                score = (vectors[part][left].astype(np.float64) @ queries[q].astype(np.float64))[None]
                found.append((np.array([q]), ids[part][left][None], score))
        for rows, those, score in found:
            scores = np.hstack([best[rows], np.where(those == query_ids[rows, None], -np.inf, score)])
            all_ids = np.hstack([best_ids[rows], those])
            # Only candidates at or above the k-th best score can stay.
            edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
            for i, row in enumerate(rows):
                keep = np.flatnonzero(scores[i] >= edge[i])
                keep = keep[np.lexsort((all_ids[i, keep], -scores[i, keep].astype(np.float64)))][:k]
                best[row, : len(keep)], best_ids[row, : len(keep)] = scores[i, keep], all_ids[i, keep]
    row, rank = np.nonzero(best > -np.inf)
    return row, best_ids[row, rank], best[row, rank].astype(np.int64)


def _best_of_large_numbers(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for products that doubles would round, with Python's whole numbers."""
    rows, chosen, scores = [], [], []
    whole = vectors.astype(object)
    for row, (own_id, query) in enumerate(zip(query_ids, queries.astype(object))):
        products = [(-score, i) for score, i in zip(whole @ query, ids.tolist()) if i != own_id]
        for score, i in heapq.nsmallest(k, products):
            rows.append(row)
            chosen.append(i)
            scores.append(-score)
    return np.array(rows, np.int64), np.array(chosen, np.int64), np.array(scores, np.int64)


def top_matches(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the k vectors with the
    highest integer inner product: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding. Vectors of another length than the
    query's, and rows with the query's own id, are no candidates; rows without
    an id take no part, and repeated rows count once. Exact, ties included; a score
    beyond 64 bits is an error.
    """
    rows = staged(quantised(vectors).filter(F.col("vec_id").isNotNull()).distinct())
    is_query = F.col("vec_id") % every == 0
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks = max(-(-n // CANDIDATE_BLOCK), min(LEAST_BLOCKS, -(-n // BUCKET)), 1)
    query_blocks = max(-(-n_queries // QUERY_BLOCK), 1)
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.filter(is_query).withColumn("q", deal(query_blocks)).select("*", all_of(blocks).alias("c"))
    candidates = rows.withColumn("c", deal(blocks)).select("*", all_of(query_blocks).alias("q"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            ids, matrix = zip(*((t.column("vec_id").to_numpy(), _matrix(t)) for t in (left, right)))
            row, vec_id, score = best_in_block(ids[0], matrix[0], ids[1], matrix[1], k)
            return pa.table({"query_id": ids[0][row], "vec_id": vec_id, "score": score})
        return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})

    keys = ["q", "c", "dims"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def top_matches_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_matches(read_table(spark, sf_dir, "embeddings"))
