"""Exact top-k search by inner product with segment statistics.

A block of vectors is turned so that its leading directions hold most of the
vectors' length, and cut into segments there, finer from level to level.  The
means and deviations of two vectors' segments bound their inner product.  Bounds go
from coarse to fine, and a query is compared exactly, in whole numbers, only with
vectors that could still reach its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import checkpointed, read_table

#: Vectors compared in one task: so many queries with so many candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Queries whose bounds are held together, and pairs that are compared exactly at a time.
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 128, 1 << 16
#: Shares of the directions that are segments of their own, coarse to fine, and segments of the others.
RESOLUTIONS, WIDE_SEGMENTS = (0.25, 0.5, 0.75, 0.875), 4
#: Components are counted in steps of 1/256.
STEPS = 256
_LARGEST = 2**63 - 1


def leading_directions(vectors: np.ndarray) -> np.ndarray:
    """Directions at right angles, as columns; those along which the vectors are longest come first."""
    unit = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def segment_statistics(vectors: np.ndarray, single: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that inner products of
    these rows are never below those of the vectors.

    The first ``single`` components are segments of their own and have no deviation.
    Within a segment, a dot product is length x the product of the means plus
    the dot product of what is left, which is at most the product of the norms.
    """
    starts = np.unique(np.linspace(single, vectors.shape[1], WIDE_SEGMENTS, endpoint=False).astype(int))
    widths, wide = np.diff([*starts, vectors.shape[1]]), vectors[:, single:]
    means = np.add.reduceat(wide, starts - single, axis=1) / widths
    left = np.add.reduceat((wide - np.repeat(means, widths, axis=1)) ** 2, starts - single, axis=1)
    return np.hstack([vectors[:, :single], means * np.sqrt(widths), np.sqrt(left)])


def possible_best(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """For each query, true for the vectors that may be among its k best; never where ``own`` is true."""
    alive, beat = ~own, np.full((len(queries), 1), -np.inf)
    if len(vectors) <= 4 * k:
        return alive
    # Rounding stays far below this; where lengths overflow, nothing is excluded.
    slack = 1e-9 * np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1).max()
    for single in sorted({int(share * vectors.shape[1]) for share in RESOLUTIONS}):
        bounds = segment_statistics(queries, single) @ segment_statistics(vectors, single).T
        # The likeliest vectors give a k-th best score to beat.
        likely = np.argpartition(np.where(alive, -bounds, np.inf), 2 * k, axis=1)[:, : 2 * k]
        scores = np.einsum("qd,qcd->qc", queries, vectors[likely])
        scores[np.take_along_axis(own, likely, axis=1) | ~np.isfinite(scores)] = -np.inf
        beat = np.maximum(beat, np.sort(scores, axis=1)[:, -k, None])
        alive &= ~(bounds < beat - slack)
    return alive


def _whole(component: float) -> int:
    return math.floor(component * STEPS) if abs(component) < 2.0**53 else int(component) * STEPS


def whole_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner product of each row with its counterpart, in steps; those too large for 64 bits are cut to fit."""
    left, right = np.floor(queries * STEPS), np.floor(vectors * STEPS)
    # Floating-point sums are exact below 2^53.
    small = np.abs(left).max(axis=1) * np.abs(right).max(axis=1) * left.shape[1] < 2.0**53
    out = np.zeros(len(left), np.int64)
    out[small] = np.einsum("pd,pd->p", left[small], right[small]).astype(np.int64)
    for i in np.flatnonzero(~small):
        score = sum(_whole(a) * _whole(b) for a, b in zip(queries[i].tolist(), vectors[i].tolist()))
        out[i] = max(-_LARGEST, min(_LARGEST, score))
    return out


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of one block of vectors for each query, never the query itself."""
    found = []
    with np.errstate(over="ignore", invalid="ignore"):
        directions = leading_directions(vectors)
        turned = np.floor(vectors * STEPS) @ directions
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part, part_ids = queries[start : start + QUERIES_AT_ONCE], query_ids[start : start + QUERIES_AT_ONCE]
            rows, columns = np.nonzero(possible_best(np.floor(part * STEPS) @ directions, turned, part_ids[:, None] == ids, k))
            pieces = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(rows), PAIRS_AT_ONCE)]
            scores = np.concatenate([np.zeros(0, np.int64), *[whole_scores(part[rows[p]], vectors[columns[p]]) for p in pieces]])
            order = np.lexsort((ids[columns], -scores, rows))
            rows, columns, scores = rows[order], columns[order], scores[order]
            best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            found.append(pd.DataFrame({"query_id": part_ids[rows[best]], "vec_id": ids[columns[best]], "score": scores[best]}))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Components are whole steps of 1/256, rounded down, so scores are whole numbers;
    those beyond 64 bits count as the largest there is.  Ties go to the smaller key.  Rows with a null key, a null vector or
    a component that is null or not finite take no part; vectors are compared
    with those of their own length.  Queries with no other vector return no row.

    Queries and candidates meet in blocks of bounded size, each pair of blocks
    in one task; a task returns k rows for each of its queries.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = checkpointed(usable.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite))
    totals = usable.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    columns, rows = max(1, math.ceil(totals["q"] / QUERY_BLOCK)), max(1, math.ceil(totals["n"] / CANDIDATE_BLOCK))
    width = F.size("vector").alias("width")
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = usable.filter("asks").select("id", "vector", width, one_of(columns).alias("column"), each_of(rows).alias("row"))
    held = usable.select("id", "vector", width, each_of(columns).alias("column"), one_of(rows).alias("row"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stack = lambda part: np.stack(part["vector"].to_numpy()).astype(np.float64)
        return top_of_block(stack(left), left["id"].to_numpy(), stack(right), right["id"].to_numpy(), k)

    cell = ["width", "column", "row"]
    found = asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 closest vectors to every 50th vector, among all embeddings."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
