"""Hard negatives for training embeddings: vectors of other labels that score nearly as high as an anchor's positives.

Candidates are stored label by label along a Hilbert curve through the coordinates that vary most, in blocks with one
Parquet row each. A block's zone map holds the least and largest value of every coordinate. Interval arithmetic on it bounds
the inner products of an anchor with all vectors of the block, which tells the blocks that its windows must read. Vectors
are compared only there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import shared_folder
from adlens.llm.vectors import matrix

CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Bytes of the vectors of one block, blocks that a task compares at once, zone maps and anchors that a task holds.
BLOCK_BYTES, SHELF, ZONES, ANCHORS = 1 << 19, 16, 1 << 10, 1 << 12
BLOCK = "block long, shelf long, label {label}, n int, ids array<long>, vectors binary, low array<double>, high array<double>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates under 2^bits; near places are near points."""
    x = cells.T.astype(np.uint64).copy()
    last = len(x) - 1
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cubes to the smallest
        side = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            flipped = (x[i] >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(flipped, np.uint64(0), (x[0] ^ x[i]) & side)
            x[0] ^= np.where(flipped, side, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[last] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << np.uint64(1) | (row ^ turned) >> np.uint64(bit) & np.uint64(1)
    return keys.view(np.int64)


def labelled(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of double arrays. Rows with a null id or label, and vectors that are null, empty or hold null
    or non-finite components, take no part; of an id's different rows the smallest counts."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("vector").cast("array<double>").alias("vector"))
    finite = F.expr("size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    return rows.where("vec_id is not null and label is not null").where(finite).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")


def store_blocks(rows: DataFrame, path: str) -> int:
    """Writes the blocks of `rows` (vec_id, label, vector) to `path` and returns the number of coordinates."""
    spread = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("spread")).orderBy(F.desc("spread"), "axis")
    axes = spread.collect()  # one row per coordinate
    width = max(1, len(axes))
    chosen = axes[:CURVE_DIMENSIONS]
    columns, low = [r.axis for r in chosen], np.array([r.low for r in chosen])
    step = np.maximum(np.array([r.high for r in chosen]) - low, 1e-300) / ((1 << CURVE_BITS) - 1)
    kind = rows.schema["label"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), width)[:, columns]
            cells = np.clip((points - low) / step, 0, (1 << CURVE_BITS) - 1)
            yield batch.append_column("place", pa.array(hilbert_keys(cells, CURVE_BITS)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, first = max(1, BLOCK_BYTES // (8 * max(1, width))), TaskContext.get().partitionId() << 32
        open_rows: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            open_rows = table if open_rows is None else pa.concat_tables([open_rows, table])
            full, open_rows = _cut(open_rows, most, False)
            for part in full:
                yield _block(part, first, width)
                first += 1
        for part in _cut(open_rows, most, True)[0] if open_rows is not None else []:
            yield _block(part, first, width)
            first += 1

    along = rows.mapInArrow(placed, f"vec_id long, label {kind}, vector array<double>, place long")
    along = along.repartitionByRange("label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id")
    along.select("vec_id", "label", "vector").mapInArrow(blocks, BLOCK.format(label=kind)).write.parquet(path)
    return width


def _cut(rows: pa.Table, most: int, to_end: bool) -> tuple[list[pa.Table], pa.Table]:
    """Runs of one label with at most `most` rows, and the rows of the last run unless `to_end`."""
    labels = rows.column("label").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    starts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
    cuts = [i for a, b in zip(starts[:-1], starts[1:], strict=True) for i in range(a, b, most)] + [len(labels)]
    parts = [rows.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
    return (parts, rows.slice(len(labels))) if to_end or not parts else (parts[:-1], parts[-1])


def _block(rows: pa.Table, number: int, width: int) -> pa.RecordBatch:
    rows = rows.sort_by("vec_id").combine_chunks()
    values = matrix(rows.column("vector"), width)
    doubles = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays([
        pa.array([number]), pa.array([number // SHELF]), rows.column("label").slice(0, 1).combine_chunks(), pa.array([len(values)], pa.int32()),
        pa.array([rows.column("vec_id").to_numpy()], pa.list_(pa.int64())), pa.array([values.tobytes()]), pa.array([values.min(0)], doubles), pa.array([values.max(0)], doubles),
    ], ["block", "shelf", "label", "n", "ids", "vectors", "low", "high"])


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the `k` largest scores above minus infinity of each row; of equal ones the first columns."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.full((len(scores), 1), -np.inf)
    above, level = scores > least, (scores == least) & (least > -np.inf)
    level &= np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True)
    return np.nonzero(above | level)


def _tops(anchors: pa.Table) -> np.ndarray:
    """The scores of each anchor's positives, which its negatives may reach but not pass; minus infinity where one is missing."""
    scores = anchors.column("scores").to_pylist()
    tops = np.full((len(scores), max(map(len, scores), default=0)), -np.inf)
    for row, values in enumerate(scores):
        tops[row, :len(values)] = values
    return tops


def needed_blocks(values: np.ndarray, same: np.ndarray, low: np.ndarray, high: np.ndarray, n: np.ndarray, k: int, tops: np.ndarray | None, percent: float) -> np.ndarray:
    """Which blocks (columns) may hold a hit of which anchor (row).

    Without `tops` the hits are the `k` best of the same label; a block with over `k` rows bounds their scores from below.
    With `tops` they are the `k` best of other labels in each window from `percent` of a top up to it; blocks that lie in the
    window bound them likewise.
    """
    up, down = np.maximum(values, 0), np.minimum(values, 0)
    most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    slack = 1e-9 * (1 + np.abs(most) + np.abs(least))
    most, least = most + slack, least - slack
    if tops is None:
        floor = np.where(same & (n > k), least, -np.inf).max(1, keepdims=True, initial=-np.inf)
        return same & (most >= floor)
    needed = np.zeros_like(same)
    for top in tops.T[:, :, None]:
        bottom = percent * top / 100
        inside = ~same & (n >= k) & (least > bottom) & (most < top)
        floor = np.maximum(bottom, np.where(inside, least, -np.inf).max(1, keepdims=True, initial=-np.inf))
        needed |= ~same & (most >= floor) & (least <= top) & (top >= 0)
    return needed


def search(anchors: DataFrame, blocks: DataFrame, width: int, k: int, percent: float | None = None) -> DataFrame:
    """(anchor_id, positive, vec_id, score): the `k` best hits of each anchor, of its own label or, with `percent`, of others.

    `anchors` has anchor_id, label, vector and scores, the scores of its positives. With `percent` the hits of each positive
    score at least that much of its score and at most the score itself, and `positive` is its place; otherwise it is 0.
    """
    kind = anchors.schema["label"].dataType.simpleString()
    turns, parts = -(-anchors.count() // ANCHORS) or 1, -(-blocks.count() // ZONES) or 1
    zones = blocks.select("block", "shelf", F.col("label").alias("own"), "n", "low", "high", F.expr(f"pmod(xxhash64(shelf), {parts})").alias("part"), F.expr(f"explode(sequence(0L, {turns - 1}L))").alias("turn"))
    asked = anchors.select("anchor_id", "label", "vector", "scores", F.expr(f"pmod(xxhash64(anchor_id), {turns})").alias("turn"), F.expr(f"explode(sequence(0L, {parts - 1}L))").alias("part"))
    columns = ["turn", "shelf", "wanted", "anchor_id", "label", "vector", "scores"]

    def routed(mine: pa.Table, zone: pa.Table) -> pa.Table:
        out = []
        own, shelves, places = np.array(zone.column("own").to_pylist(), object), zone.column("shelf").to_numpy(), zone.column("block").to_numpy() % SHELF
        low, high, n = matrix(zone.column("low"), width), matrix(zone.column("high"), width), zone.column("n").to_numpy()
        for start in range(0, mine.num_rows if len(own) else 0, 512):
            some = mine.slice(start, 512)
            same = (np.array(some.column("label").to_pylist(), object)[:, None] == own).astype(bool)
            needed = needed_blocks(matrix(some.column("vector"), width), same, low, high, n, k, None if percent is None else _tops(some), percent or 0)
            names, shelf = np.unique(shelves, return_inverse=True)
            wanted = np.zeros((some.num_rows, len(names)), np.int64)
            row, block = np.nonzero(needed)
            np.bitwise_or.at(wanted, (row, shelf[block]), 1 << places[block])
            row, at = np.nonzero(wanted)
            out.append(some.take(pa.array(row)).append_column("shelf", pa.array(names[at])).append_column("wanted", pa.array(wanted[row, at])).select(columns))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], t) for c, t in zip(columns, [pa.int64()] * 4 + [mine.schema.field(c).type for c in columns[4:]], strict=True)})

    routes = asked.groupBy("part", "turn").cogroup(zones.groupBy("part", "turn")).applyInArrow(routed, f"turn long, shelf long, wanted long, anchor_id long, label {kind}, vector array<double>, scores array<double>").checkpoint()
    read = blocks.select("block", "shelf", "ids", "vectors").join(routes.select("shelf", F.col("turn").alias("round")).distinct(), "shelf")

    def compared(mine: pa.Table, held: pa.Table) -> pa.Table:
        hits: list[tuple[np.ndarray, ...]] = []
        own, wanted, values = mine.column("anchor_id").to_numpy(), mine.column("wanted").to_numpy(), matrix(mine.column("vector"), width)
        tops = np.full((len(own), 1), np.inf) if percent is None else _tops(mine)
        for block, ids, vectors in zip(held.column("block").to_pylist(), held.column("ids"), held.column("vectors"), strict=True):
            ids, candidates = ids.values.to_numpy(), np.frombuffer(vectors.as_buffer()).reshape(-1, width)
            rows = np.flatnonzero(wanted >> block % SHELF & 1)
            for some in (rows[i:i + 512] for i in range(0, len(rows), 512)):
                scores = values[some] @ candidates.T
                scores[own[some][:, None] == ids] = -np.inf
                for place, top in enumerate(tops[some].T[:, :, None]):
                    fits = scores if percent is None else np.where((100 * scores >= percent * top) & (scores <= top), scores, -np.inf)
                    row, at = best(fits, k)
                    hits.append((own[some[row]], np.full(len(row), place), ids[at], scores[row, at]))
        kinds = np.int64, np.int64, np.int64, np.float64
        return pa.table([np.concatenate([np.zeros(0, t), *x]) for t, x in zip(kinds, zip(*hits, strict=True) if hits else [()] * 4, strict=True)], ["anchor_id", "positive", "vec_id", "score"])

    pairs = routes.groupBy("shelf", "turn").cogroup(read.groupBy("shelf", "round")).applyInArrow(compared, "anchor_id long, positive long, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: float = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training with hard negatives.

    Both tables have vec_id, label and vector. An anchor's positives are its `positives` best other vectors of the same label
    by inner product. The negatives of a positive are the `negatives` best vectors of other labels that score at least
    `percent` of the positive's score and at most that score. Ties go to smaller ids. What takes part is told at `labelled`.
    Extra columns are ignored; without candidates or anchors there are no rows.
    """
    path = f"{shared_folder(vectors.sparkSession)}/negatives-{uuid.uuid4().hex}"
    width = store_blocks(labelled(vectors), path)
    blocks = vectors.sparkSession.read.schema(BLOCK.format(label=vectors.schema["label"].dataType.simpleString())).parquet(path)
    asked = labelled(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector").withColumn("scores", F.array().cast("array<double>")).checkpoint()
    near = search(asked, blocks, width, positives).checkpoint()
    ranked = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))  # at most `positives` each
    asked = asked.drop("scores").join(ranked, "anchor_id").select("anchor_id", "label", "vector", F.col("near.score").alias("scores")).checkpoint()
    hits = search(asked, blocks, width, negatives, percent)
    chosen = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hits.join(chosen, ["anchor_id", "positive"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
