"""Approximate search for the largest inner products through p-stable hashing with several probes per table.

Vectors get a further component that gives them one length, and queries are scaled to that length, so that near vectors
have large inner products. A hash is the bin of a random Gaussian projection; a bucket is a tuple of hashes. A query
visits buckets in the order of the estimated chance that a near vector lies in them, until these chances add up to
`cover` in each table. Candidates of all tables are merged and ranked by their exact scores. A query that has found too
few goes on through the buckets of one table until it has enough or has seen all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import shared_folder
from adlens.llm.vectors import matrix, nearest, search_cells, usable

TABLES, COVER, SEED = 2, 0.85, 7
#: Bin width in standard deviations of a projection, and vectors that a bucket should hold on average.
BIN, BUCKET_ROWS = 2.0, 256
#: Vectors drawn to learn how far near neighbours are.
SAMPLE = 2000

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))), otypes=[float])


def approximate_top_k(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, cover: float = COVER) -> DataFrame:
    """(query_id, rank, vec_id, score) of the `k` nearest vectors found, by exact inner product, ties to smaller ids.

    Every query gets `k` rows, or all vectors if there are fewer.
    Both tables have vec_id and vector; a query's own id is no hit. Zero vectors and rows that `usable` leaves out take
    no part. All vectors are indexed; the number of hashes grows with the logarithm of their number.
    """
    shared_folder(vectors.sparkSession)
    rows = usable(vectors, nonzero=True).checkpoint()
    facts = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(F.expr("aggregate(vector, 0d, (s, x) -> s + x * x)")).alias("square")).first()
    n, width, length = facts.n, facts.width or 1, sqrt(facts.square or 1.0)
    hashes = max(2, round(log2(max(2, n / BUCKET_ROWS)) / 1.8))
    random = np.random.default_rng(SEED)
    lines = random.normal(size=(tables, width + 1, hashes))
    shifts = random.uniform(0, BIN, size=(tables, 1, hashes))

    def lifted(x: np.ndarray, query: bool) -> np.ndarray:
        """Vectors of length 1 with one component more."""
        if query:
            return np.column_stack([x / np.sqrt((x ** 2).sum(1, keepdims=True)), np.zeros(len(x))])
        x = x / length
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x ** 2).sum(1)))])

    def bucket(x: np.ndarray, table: int) -> np.ndarray:
        return np.floor((x @ lines[table] + shifts[table]) / BIN).astype(np.int64)

    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample = matrix(drawn.column("vector").cast(pa.list_(pa.float64())), width) if drawn.num_rows else np.ones((1, width))
    some = np.sort(lifted(sample[:200], True) @ lifted(sample, False).T, axis=1)
    spread = max(0.05, sqrt(max(0.0, 2 - 2 * float(np.median(some[:, -min(len(sample), 3)])))))  # usual distance of a near vector

    # buckets are numbered by their hashes, each shifted and cut to a range that projections of unit vectors keep to
    span = 16
    weights = span ** np.arange(hashes)

    def number(bins: np.ndarray, table: int) -> np.ndarray:
        return np.clip(bins + span // 2, 0, span - 1) @ weights + table * span ** hashes

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = lifted(matrix(batch.column("vector"), width), False)
            for table in range(tables):
                yield pa.RecordBatch.from_arrays([pa.array(number(bucket(x, table), table)), *batch.columns], ["cell", "vec_id", "vector"])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.arange(-span // 2, span // 2)
        for batch in batches:
            x = lifted(matrix(batch.column("vector"), width), True)
            for table in range(tables):
                at = (x @ lines[table] + shifts[table])[:, :, None]
                chance = _normal(((bins + 1) * BIN - at) / spread) - _normal((bins * BIN - at) / spread)
                row, cell = [], []
                for i, each in enumerate(chance):
                    places, total = np.zeros(1, np.int64), np.ones(1)
                    for h, p in enumerate(each):  # bins of a negligible chance can't lie in a visited bucket
                        likely = np.flatnonzero(p > 1e-3)
                        total = (total[:, None] * p[likely]).ravel()
                        places = (places[:, None] + likely * weights[h]).ravel()
                        places, total = places[total > 1e-6], total[total > 1e-6]
                    order = np.argsort(-total, kind="stable")
                    seen = np.cumsum(total[order])
                    visited = order[:int(np.searchsorted(seen, cover * seen[-1])) + 1]
                    row.append(np.full(len(visited), i))
                    cell.append(places[visited] + table * span ** hashes)
                row, cell = np.concatenate(row), np.concatenate(cell)
                yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("vec_id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(np.full(len(row), -np.inf))], ["cell", "query_id", "vector", "least"])

    cells = rows.mapInArrow(indexed, "cell long, vec_id long, vector array<double>")
    asked = usable(queries, nonzero=True).checkpoint()
    kind = "cell long, query_id long, vector array<double>, least double"
    found = nearest(search_cells(cells, asked.mapInArrow(probes, kind), width, k), k, tables).checkpoint()
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    wanting = asked.join(enough, "vec_id", "left_anti").checkpoint()
    if not n or wanting.isEmpty():
        return found

    first = cells.where(F.col("cell") < span ** hashes)
    held = first.groupBy("cell").count().orderBy("cell").toArrow()
    shared = vectors.sparkSession.sparkContext.broadcast((held.column("cell").to_numpy(), held.column("count").to_numpy()))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The most likely buckets of the first table that hold `k` vectors besides the query's own."""
        numbers, counts = shared.value
        low = (numbers[:, None] // weights % span - span // 2) * BIN
        for batch in batches:
            at = lifted(matrix(batch.column("vector"), width), True) @ lines[0] + shifts[0]
            for i, each in enumerate(at):
                chance = (_normal((low + BIN - each) / spread) - _normal((low - each) / spread)).prod(1)
                order = np.lexsort((((low + BIN / 2 - each) ** 2).sum(1), -chance))  # far buckets all have a chance of 0
                visited = numbers[order[:int(np.searchsorted(np.cumsum(counts[order]), k + 1)) + 1]]
                row = pa.array(np.full(len(visited), i))
                yield pa.RecordBatch.from_arrays([pa.array(visited), batch.column("vec_id").take(row), batch.column("vector").take(row), pa.array(np.full(len(visited), -np.inf))], ["cell", "query_id", "vector", "least"])

    earlier = found.select("query_id", F.array(F.struct((-F.col("score")).alias("minus_score"), "vec_id")).alias("hits"))
    return nearest(earlier.unionByName(search_cells(first, wanting.mapInArrow(further, kind), width, k)), k, 2)
