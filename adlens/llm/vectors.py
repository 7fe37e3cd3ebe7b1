"""Shared steps of the vector searches: usable rows, exact scoring within cells, and merging of hits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at once; larger cells are split.
CELL_ROWS = 1 << 16
HITS = "query_id long, hits array<struct<minus_score: double, vec_id: long>>"


def usable(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """(vec_id, vector) of double arrays, one row per id.

    Rows without an id, and vectors that are null, empty or hold null or non-finite components, take no part; with
    `nonzero` nor do zero vectors. Of an id's different vectors the smallest counts.
    """
    finite = F.expr("size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).where("vec_id is not null").where(finite)
    if nonzero:
        rows = rows.where("exists(vector, x -> x <> 0)")
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled with zeros and longer ones cut to `width`."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def search_cells(vectors: DataFrame, routes: DataFrame, width: int, k: int) -> DataFrame:
    """The `k` best vectors of every (cell, query): `vectors` has (cell, vec_id, vector), `routes` (cell, query_id, vector, least).

    Scores are inner products; those under `least` are left out. Cells with very many vectors or queries are split.
    """
    splits = vectors.groupBy("cell").count().select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    splits = splits.join(routes.groupBy("cell").count().select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("turns")), "cell")
    left = vectors.join(splits, "cell").select("cell", F.expr("pmod(xxhash64(vec_id), parts)").cast("int").alias("part"), F.explode(F.expr("sequence(0, turns - 1)")).alias("turn"), "vec_id", "vector")
    right = routes.join(splits, "cell").select("cell", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.expr("pmod(xxhash64(query_id), turns)").cast("int").alias("turn"), "query_id", "vector", "least")

    def best(mine: pa.Table, asked: pa.Table) -> pa.Table:
        kind = pa.list_(pa.struct([("minus_score", pa.float64()), ("vec_id", pa.int64())]))
        ids, queries = mine.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
        values, least = matrix(mine.column("vector"), width), asked.column("least").to_numpy()
        wanted = matrix(asked.column("vector"), width)
        hits: list[list[dict]] = []
        for start in range(0, len(queries) if len(ids) else 0, step := max(1, (1 << 22) // max(1, len(ids)))):
            block, own = wanted[start:start + step], queries[start:start + step]
            scores = block @ values.T
            scores[own[:, None] == ids] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
            slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
            row, place = np.nonzero((scores > -np.inf) & (scores >= np.maximum(floor, least[start:start + step])[:, None] - slack[:, None]))
            exact = np.concatenate([np.zeros(0), *((block[row[i:i + 65536]] * values[place[i:i + 65536]]).sum(1) for i in range(0, len(row), 65536))])
            order = np.lexsort((ids[place], -exact, row))
            row, found, exact = row[order], ids[place[order]], exact[order]
            first = np.searchsorted(row, np.arange(len(own) + 1))
            hits += [[{"minus_score": -s, "vec_id": i} for s, i in zip(exact[a:min(a + k, b)].tolist(), found[a:min(a + k, b)].tolist(), strict=True)] for a, b in zip(first[:-1], first[1:], strict=True)]
        some = [i for i, x in enumerate(hits) if x]
        return pa.table({"query_id": pa.array(queries[some], pa.int64()), "hits": pa.array([hits[i] for i in some], kind)})

    keys = ["cell", "part", "turn"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, HITS)


def nearest(hits: DataFrame, k: int, copies: int = 4) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's `k` best hits over all cells; equal scores go to smaller ids.

    A query may have met a vector up to `copies` times, so its `k` best are among that many times `k` hits.
    """
    merged = hits.groupBy("query_id").agg(F.slice(F.array_distinct(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, copies * k)), 1, k).alias("hits"))
    return merged.select("query_id", F.posexplode("hits").alias("place", "hit")).select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus_score")).alias("score"))
