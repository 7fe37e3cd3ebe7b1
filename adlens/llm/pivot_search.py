"""Exact search for the largest inner products through an index of distances to pivots.

A further component gives all vectors the same length; larger inner products then mean smaller distances. Each vector is
keyed by its nearest pivot and its distance to it, and each pivot's vectors are cut into annuli of rising distance. By
the triangle inequality the distance between a query and a pivot bounds every score in an annulus. A query visits its
most promising annuli first; its k-th best score there rules out all annuli whose bound is lower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import shared_folder
from adlens.llm.vectors import matrix, nearest, search_cells, usable

#: Pivots are this many vectors, drawn by a hash of their ids.
PIVOTS, RINGS_PER_PIVOT, BINS = 16, 4, 1024
FIRST_VISITS = 2


def distances(rows: np.ndarray, last: np.ndarray, pivots: np.ndarray, pivot_last: np.ndarray) -> np.ndarray:
    """Distances of rows to pivots, where `last` is the further component."""
    square = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T + (last[:, None] - pivot_last) ** 2
    return np.sqrt(np.maximum(square, 0))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the `k` vectors with the largest inner products, ties to smaller ids.

    Both tables have vec_id and vector; a query's own id is no hit. Rows that `usable` leaves out take no part, and
    missing components of shorter vectors count as 0. Fewer candidates than `k` give fewer rows.
    """
    shared_folder(vectors.sparkSession)
    rows = usable(vectors).checkpoint()
    facts = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(F.expr("aggregate(vector, 0d, (s, x) -> s + x * x)")).alias("square")).first()
    width, most = facts.width or 1, facts.square or 0.0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix(sample.column("vector").cast(pa.list_(pa.float64())), width) if sample.num_rows else np.zeros((1, width))

    def last(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(most - (x ** 2).sum(1), 0))

    pivot_last, reach = last(pivots), 2 * np.sqrt(most) + 1e-6

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            away = distances(x, last(x), pivots, pivot_last)
            pivot = away.argmin(1)
            ring = np.minimum(away[np.arange(len(x)), pivot] / reach * BINS, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype(np.int32)), pa.array(ring)], ["vec_id", "vector", "pivot", "bin"])

    index = rows.mapInArrow(placed, "vec_id long, vector array<double>, pivot int, bin int").checkpoint()
    cell = np.full((len(pivots), BINS), -1, np.int64)  # annuli of about equal numbers of vectors, in order of distance
    inner, outer, owner, held, in_ring = [], [], [], 0, facts.n / (PIVOTS * RINGS_PER_PIVOT)
    for x in sorted(index.groupBy("pivot", "bin").count().collect()):
        if not owner or owner[-1] != x.pivot or held >= in_ring:
            inner, outer, owner, held = [*inner, x.bin], [*outer, x.bin], [*owner, x.pivot], 0
        held, outer[-1], cell[x.pivot, x.bin] = held + x["count"], x.bin, len(owner) - 1
    low, high, owner = np.array(inner) * reach / BINS, (np.array(outer) + 1) * reach / BINS, np.array(owner, np.int64)

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(cell[batch.column("pivot").to_numpy(), batch.column("bin").to_numpy()]), *batch.columns[:2]], ["cell", "vec_id", "vector"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells that a query still has to see: the most promising ones at first, then all that its k-th score leaves open."""
        for batch in batches:
            x, kth = matrix(batch.column("vector"), width), batch.column("kth").to_numpy(zero_copy_only=False)
            away = distances(x, np.zeros(len(x)), pivots, pivot_last)[:, owner]
            gap = np.maximum(0, np.maximum(low - away, away - high) - 1e-6 * reach)
            bound = ((x ** 2).sum(1)[:, None] + most - gap ** 2) / 2
            order = np.lexsort((np.abs(away - (low + high) / 2), -bound))
            turn = np.empty_like(order)
            np.put_along_axis(turn, order, np.arange(len(owner))[None, :].repeat(len(x), 0), 1)
            start = np.isnan(kth)[:, None]
            row, to = np.nonzero(np.where(start, turn < FIRST_VISITS, (turn >= FIRST_VISITS) & (bound >= kth[:, None] - 1e-6 * (1 + most))))
            least = np.nan_to_num(kth, nan=-np.inf)[row]
            yield pa.RecordBatch.from_arrays([pa.array(to), batch.column("vec_id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(least)], ["cell", "query_id", "vector", "least"])

    route = "cell long, query_id long, vector array<double>, least double"
    cells, asked = index.mapInArrow(annuli, "cell long, vec_id long, vector array<double>"), usable(queries).checkpoint()
    first = search_cells(cells, asked.withColumn("kth", F.lit(None).cast("double")).mapInArrow(visits, route), width, k).checkpoint()
    known = nearest(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    rest = asked.join(known, "vec_id", "left").withColumn("kth", F.coalesce("kth", F.lit(float("-inf"))))
    return nearest(first.unionByName(search_cells(cells, rest.mapInArrow(visits, route), width, k)), k)
