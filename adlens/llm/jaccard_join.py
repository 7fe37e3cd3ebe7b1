"""Similarity self-join of documents: which texts share at least 80% of their distinct five-word shingles.

The join is exact. Two sets that similar must share one of their first fifth of shingles in any common order; the order
used here puts shingles last that many documents hold. Documents with such a shingle in common form a block. Within the
blocks R-trees over count vectors (shingles per hash group) find the pairs whose summed coordinate minima still allow
the similarity, and only those have their sets compared. Counts of long texts are much alike whatever the texts say; there
the shingles' parities, one bit for each of about as many hash groups as the set has shingles, rule out most pairs.

A pair is looked for in the block of the first shingle that both sets hold. All they share lies from there on, so texts
that have a template in common, but too much of their own before it, are no pair of the template's blocks. Large blocks
are dealt into parts, and each pair of parts is a task of its own.

Documents with equal sets are one node of the graph, and a pair whose ends are already connected is not compared again.
A task gathers the members of its part that possible pairs connect. The same gathering found in many blocks is kept once;
then its sets are compared, and only links that join two groups come back. So neither large groups of copies nor of similar
texts are written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.graph import components
from adlens.llm.storage import may_hold, shared_folder
from adlens.llm.text import chunks, words

SHINGLE_WORDS, PERCENT = 5, 80
GROUPS = 256
#: Counts are stored in 8 bits; the largest value stands for any larger count.
MOST = (1 << 8) - 1
#: Sets of so many shingles have parities besides their counts.
PARITY_FROM = 1024
#: Bits of a shingle's hash; the remaining bits of a 64-bit sort key number the documents of a chunk.
HASH_BITS, TEXTS_AT_ONCE = 52, 4000
COMMON_IN_CHUNK, COMMON_KEPT = 3, 500_000
LEAF = 32
#: Sets of a block that one task compares with as many others; larger blocks are split.
PART_SETS = 1 << 11
SUMMARY = "row_key long, set_id long, n_shingles long, counts binary, parities binary, common array<long>, common_counts array<long>"


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit integers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their offsets; at most `TEXTS_AT_ONCE` texts at a time."""
    distinct, codes, offsets = words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    word = np.append(hashes[codes], np.zeros(SHINGLE_WORDS, np.uint64))
    lengths = np.diff(offsets)
    # a text of 1 to 4 words has one shingle; beyond its end the words count as 0 and its length keeps it apart
    number = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    row = np.repeat(np.arange(len(lengths)), number)
    at = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(number) - number), number)
    total = np.repeat(np.minimum(lengths, SHINGLE_WORDS), number).astype(np.uint64)
    short = lengths[row] < SHINGLE_WORDS
    for k in range(SHINGLE_WORDS):
        part = word[at + k]
        part[short & (k >= lengths[row])] = 0
        total = mixed(total + part)
    keys = np.sort(total >> np.uint64(64 - HASH_BITS) | row.astype(np.uint64) << np.uint64(HASH_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    return keys & np.uint64((1 << HASH_BITS) - 1), np.searchsorted(keys, np.arange(len(lengths) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))


def set_ids(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set: equal sets have equal numbers."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets + np.uint64(1)))])
    return mixed(total[at[1:]] - total[at[:-1]]).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for chunk in chunks(batches):
        for start in range(0, chunk.num_rows, TEXTS_AT_ONCE):
            part = chunk.slice(start, TEXTS_AT_ONCE)
            sets, at = shingle_sets(part.column("text"))
            yield part, sets, at, set_ids(sets, at)


def _once(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Marks the first of each group of equal, non-empty sets."""
    first = np.zeros(len(ids), bool)
    first[np.unique(ids, return_index=True)[1]] = True
    return first & (np.diff(at) > 0)


def set_parities(sets: np.ndarray) -> bytes:
    """For each of a power of two of hash groups whether it holds an odd number of the set's shingles; empty for small sets."""
    if len(sets) < PARITY_FROM:
        return b""
    groups = 1 << round(np.log2(len(sets)))
    return np.packbits(np.bincount((sets % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8) & 1).tobytes()


def close_parities(parities: pa.Array, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs of rows (a, b) may be similar by their parities.

    Sets have at least as many shingles that the other one lacks as they have different parities. Of two lengths the
    longer one is folded.
    """
    lengths = pc.binary_length(parities).to_numpy(zero_copy_only=False)
    shorter, kept = np.minimum(lengths[a], lengths[b]), np.ones(len(a), bool)
    for length in np.unique(shorter[shorter > 0]).tolist():
        pairs = np.flatnonzero(shorter == length)
        rows, place = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x.as_buffer(), np.uint64).reshape(-1, length // 8)) for x in parities.take(pa.array(rows))])
        x, y = place.reshape(2, -1)
        for part in np.array_split(np.arange(len(pairs)), -(-len(pairs) * length >> 22) or 1):
            apart = np.bitwise_count(bits[x[part]] ^ bits[y[part]]).sum(1, dtype=np.int64)
            kept[pairs[part]] = (100 + PERCENT) * apart <= (100 - PERCENT) * (size[a[pairs[part]]] + size[b[pairs[part]]])
    return kept


def summaries(docs: DataFrame) -> DataFrame:
    """For each document its set's number, size and count vector; some rows also list shingles common near them."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, at, ids in _parts(batches):
            sizes = np.diff(at)
            row = np.repeat(np.arange(len(sizes)), sizes)
            counts = np.bincount(row * GROUPS + (sets % np.uint64(GROUPS)).astype(np.int64), minlength=len(sizes) * GROUPS)
            counts = np.minimum(counts, MOST).astype(np.uint8).reshape(-1, GROUPS)
            seen, times = np.unique(sets[np.repeat(_once(ids, at), sizes)], return_counts=True)
            often = times >= COMMON_IN_CHUNK
            rest = [None] * (len(sizes) - 1)
            yield pa.RecordBatch.from_arrays([
                part.column("row_key"), pa.array(ids, mask=sizes == 0), pa.array(sizes), pa.array([x.tobytes() for x in counts]),
                pa.array([set_parities(sets[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                pa.array([seen[often].view(np.int64), *rest], pa.list_(pa.int64())), pa.array([times[often], *rest], pa.list_(pa.int64())),
            ], ["row_key", "set_id", "n_shingles", "counts", "parities", "common", "common_counts"])

    return docs.mapInArrow(summed, SUMMARY)


def common_shingles(summary: DataFrame) -> np.ndarray:
    """The shingles that most documents hold, at most `COMMON_KEPT`. They only decide the order, never the result."""
    listed = summary.where("common is not null").select(F.explode(F.arrays_zip("common", "common_counts")).alias("x"))
    most = listed.groupBy(F.col("x.common").alias("shingle")).agg(F.sum("x.common_counts").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT)
    return np.sort(most.select("shingle").toPandas()["shingle"].to_numpy(np.uint64))


def first_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(shingle, set_id, n_shingles, reach) for the first fifth of each set, common shingles last.

    The reach counts the set's shingles from this one on, in the order that all sets share.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(shared.value, np.uint64(1 << 63))
        marked = np.zeros(1 << 22, bool)
        marked[(shared.value % np.uint64(1 << 22)).astype(np.int64)] = True
        for _, sets, at, ids in _parts(batches):
            sizes = np.diff(at)
            late = np.flatnonzero(marked[(sets % np.uint64(1 << 22)).astype(np.int64)])
            late = late[known[np.searchsorted(known, sets[late])] == sets[late]]
            is_late = np.zeros(len(sets), np.int64)
            is_late[late] = 1
            lates = np.concatenate([[0], np.cumsum(is_late)])
            row = np.repeat(np.arange(len(sizes)), sizes)
            late_before = lates[:-1] - lates[at[row]]
            early_before = np.arange(len(sets)) - at[row] - late_before
            early = sizes - (lates[at[1:]] - lates[at[:-1]])
            place = np.where(is_late == 1, early[row] + late_before, early_before)
            need = sizes - -(-sizes * PERCENT // 100) + 1
            kept = np.flatnonzero((place < need[row]) & _once(ids, at)[row])
            yield pa.RecordBatch.from_arrays([pa.array(sets[kept].view(np.int64)), pa.array(ids[row[kept]]), pa.array(sizes[row[kept]]), pa.array((sizes[row] - place)[kept])], ["shingle", "set_id", "n_shingles", "reach"])

    return docs.mapInArrow(listed, "shingle long, set_id long, n_shingles long, reach long")


@dataclass
class Members:
    """Sets of a block, or the nodes of one level of an R-tree over them, with bounds of what lies below each."""

    counts: np.ndarray  # largest count of each coordinate
    size: np.ndarray  # smallest
    reach: np.ndarray  # largest
    first: np.ndarray  # smallest component
    last: np.ndarray  # largest component

    def take(self, rows: np.ndarray) -> Members:
        return Members(self.counts[rows], self.size[rows], self.reach[rows], self.first[rows], self.last[rows])

    def above(self) -> Members:
        at = np.arange(0, len(self.size), LEAF)
        return Members(np.maximum.reduceat(self.counts, at), np.minimum.reduceat(self.size, at), np.maximum.reduceat(self.reach, at), np.minimum.reduceat(self.first, at), np.maximum.reduceat(self.last, at))

    def order(self) -> np.ndarray:
        """Sets of a large component side by side, so that whole nodes of it are passed over; then by size."""
        _, number, times = np.unique(self.first, return_inverse=True, return_counts=True)
        return np.lexsort((*self.counts.T[:2], self.size, np.where(times[number] > LEAF, number, -1)))


def tree_pairs(left: Members, right: Members) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components, one set from each side, that may be similar, found by joining two R-trees.

    The minima of two nodes' coordinates, summed, bound any overlap of their sets, and so does either reach; the bound
    must come up to the share that the sizes ask for.
    """
    nothing = np.zeros(0, np.int64)
    if not len(left.size) or not len(right.size):
        return nothing, nothing
    orders = left.order(), right.order()
    levels = [(left.take(orders[0]), right.take(orders[1]))]
    while max(len(side.size) for side in levels[-1]) > LEAF:
        levels.append(tuple(side.above() for side in levels[-1]))
    a, b = (x.ravel() for x in np.indices([len(side.size) for side in levels[-1]]))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    stack = [(len(levels) - 1, a, b)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 1 << 15:
            stack += [(level, a[i:i + (1 << 15)], b[i:i + (1 << 15)]) for i in range(0, len(a), 1 << 15)]
            continue
        x, y = levels[level]
        least = PERCENT * (x.size[a] + y.size[b])
        kept = ((100 + PERCENT) * np.minimum(x.reach[a], y.reach[b]) >= least) & ((x.first[a] != y.last[b]) | (x.last[a] != y.first[b]))
        a, b, least = a[kept], b[kept], least[kept]
        kept = (100 + PERCENT) * np.minimum(x.counts[a], y.counts[b]).sum(1) >= least
        a, b = a[kept], b[kept]
        if level == 0:
            found.append((orders[0][a], orders[1][b]))
        elif len(a):
            below = [len(side.size) for side in levels[level - 1]]
            for i in range(0, len(a), 64):
                x = (a[i:i + 64, None, None] * LEAF + np.arange(LEAF)[:, None] + np.zeros((1, LEAF), np.int64)).ravel()
                y = (b[i:i + 64, None, None] * LEAF + np.zeros((LEAF, 1), np.int64) + np.arange(LEAF)).ravel()
                inside = (x < below[0]) & (y < below[1])
                stack.append((level - 1, x[inside], y[inside]))
    return tuple(np.concatenate([nothing, *x]) for x in zip(*found, strict=True)) if found else (nothing, nothing)


def points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Stored count vectors as rows."""
    counts = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS).astype(np.int32)
    return np.where(counts == MOST, 1 << 20, counts)


def alike(x: pa.Buffer, y: pa.Buffer) -> bool:
    """Whether two stored sets reach the similarity."""
    both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(both) - shared)


def similar(pairs: DataFrame, summary: DataFrame, keyed: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of sets that reach the similarity: first by their count vectors, then by the sets."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap = np.minimum(points(batch.column("x")), points(batch.column("y"))).sum(1)
            sizes = [batch.column(x).to_numpy() for x in ("m", "n")]
            kept = (100 + PERCENT) * overlap >= PERCENT * (sizes[0] + sizes[1])
            rows = np.flatnonzero(kept)
            kept[rows] = close_parities(pa.concat_arrays([batch.column("p"), batch.column("q")]), np.concatenate(sizes), rows, rows + batch.num_rows)
            yield batch.select(["a", "b", "row_a", "row_b"]).filter(pa.array(kept))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [alike(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = summary.select(F.col("set_id").alias("a"), F.col("row_key").alias("row_a"), F.col("counts").alias("x"), F.col("parities").alias("p"), F.col("n_shingles").alias("m"))
    right = summary.select(F.col("set_id").alias("b"), F.col("row_key").alias("row_b"), F.col("counts").alias("y"), F.col("parities").alias("q"), F.col("n_shingles").alias("n"))
    close = pairs.join(left, "a").join(right, "b").select("a", "b", "row_a", "row_b", "x", "y", "p", "q", "m", "n")
    close = close.mapInArrow(possible, "a long, b long, row_a long, row_b long").checkpoint()
    wanted = close.select(F.explode(F.array("row_a", "row_b")).alias("row_key")).distinct()
    sets = _stored_sets(keyed, wanted).checkpoint()
    first, second = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return close.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")


def dealt(grouped: DataFrame) -> DataFrame:
    """The members of all blocks that may still hold a link, each with the (part, turn) of the tasks that need it.

    `grouped` has shingle, set_id, n_shingles, reach and component. A task compares the chosen members of its part with
    all members of its turn. Either of two choices meets every pair that matters, and the smaller one is taken: the
    members outside the block's largest component, or those that reach over as much as two sets of their size must
    share, as the smaller set of a similar pair does.
    """
    early = f"{100 + PERCENT} * reach >= {2 * PERCENT} * n_shingles"
    facts = grouped.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"), F.expr(f"count_if({early})").alias("n_early"), F.max("reach").alias("reach"))
    facts = facts.groupBy("shingle").agg(F.count("*").alias("n_components"), F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"), F.bit_xor("members").alias("members"), F.sum("n_early").alias("n_early"), F.max("reach").alias("reach"))
    # of blocks with the same members the one of the first shingle has all their pairs
    facts = facts.where("n_components > 1").groupBy("n", "members").agg(F.max_by(F.struct("shingle", "n_early", "most"), "reach").alias("b")).where("b.n_early > 0")
    facts = facts.select("b.*", "n", F.expr("n - b.most.n < b.n_early").alias("by_component"))
    parts = facts.select("shingle", "by_component", F.col("most.component").alias("largest"), F.expr(f"ceil(least(n - most.n, n_early) / {PART_SETS})").alias("parts"), F.expr(f"ceil(n / {PART_SETS})").alias("turns"))
    members = grouped.join(parts, "shingle").withColumn("chosen", F.expr(f"if(by_component, component <> largest, {early})"))
    members = members.withColumn("own_part", F.expr("pmod(set_id, parts)")).withColumn("own_turn", F.expr("pmod(set_id, turns)"))
    tasks = "array_distinct(concat(transform(sequence(0L, parts - 1), p -> struct(p as part, own_turn as turn)), transform(filter(sequence(0L, turns - 1), t -> chosen), t -> struct(own_part as part, t as turn))))"
    return members.withColumn("task", F.explode(F.expr(tasks))).select("shingle", "task.part", "task.turn", "set_id", "n_shingles", "reach", "component", "chosen", "own_part", "own_turn")


def _groups(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_shingles, component) for each row; the component of a text without words is null."""
    shared_folder(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    summary = summaries(keyed).checkpoint()
    single = summary.where("set_id is not null").groupBy("set_id").agg(F.min_by(F.struct("row_key", "n_shingles", "counts", "parities"), "row_key").alias("s")).select("set_id", "s.*").checkpoint()
    first = first_shingles(keyed, common_shingles(summary))

    shared = first.groupBy("shingle").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last"), F.min_by("n_shingles", "set_id").alias("other")).where("lead <> last").drop("last").checkpoint()
    blocks = first.where(may_hold(shared.select("shingle"), "shingle", 1 << 18)).join(shared, "shingle").checkpoint()
    within = f"100 * least(n_shingles, other) >= {PERCENT} * greatest(n_shingles, other)"
    stars = blocks.where(f"set_id <> lead and {within}").select(F.col("set_id").alias("a"), F.col("lead").alias("b")).distinct()
    links = similar(stars, single, keyed).checkpoint()
    known = components(links)

    grouped = blocks.select("shingle", "set_id", "n_shingles", "reach").repartition("set_id").distinct()
    grouped = grouped.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).checkpoint()
    members, task = dealt(grouped).join(single.select("set_id", "counts", "parities"), "set_id"), ["shingle", "part", "turn"]
    gathered = members.groupBy(*task).applyInArrow(_gatherings, "gathering long, set_id long, n_shingles long, component long, counts binary, parities binary")
    partnered = gathered.dropDuplicates(["gathering", "set_id"]).checkpoint()
    sets = _stored_sets(keyed, partnered.select("set_id").distinct().join(single, "set_id").select("row_key"))
    links = links.unionByName(partnered.join(sets, "set_id").groupBy("gathering").applyInArrow(_joining_links, "a long, b long"))

    number = summary.groupBy("row_key").agg(F.first("set_id").alias("set_id"), F.first("n_shingles").alias("n_shingles"))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).join(number, "row_key").join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    return rows.select("doc_id", "row_key", "n_shingles", F.coalesce("component", "set_id").alias("component"))


def jaccard_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row; component_id is the smallest doc_id that links of similar texts reach.

    Words are what lies between ASCII white space, in lower case for A to Z. Texts of fewer than five words have one
    shingle, the whole text; null and blank texts have none and are linked with nothing. Repeated rows and ids are
    documents of their own. Columns other than doc_id and text are ignored.
    """
    rows = _groups(docs)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those that belong to the group of a document with a smaller doc_id.

    Groups are those of `jaccard_components`. Texts without words stay, ids come before nulls, and rows that agree in doc_id and text become one.
    """
    rows = _groups(docs)
    first = rows.where("component is not null").groupBy("component").agg(F.expr("min(struct(doc_id is null, doc_id, row_key)).row_key").alias("row_key"))
    kept = first.select("row_key").unionByName(rows.where("component is null").select("row_key").distinct())
    own = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return own.join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")


def _possible_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a task's members that may be similar and aren't connected yet."""
    component = table.column("component").to_numpy()
    every = Members(points(table.column("counts")), table.column("n_shingles").to_numpy(), table.column("reach").to_numpy(), component, component)
    left = np.flatnonzero(table.column("chosen").to_numpy() & (table.column("own_part").to_numpy() == table.column("part").to_numpy()))
    right = np.flatnonzero(table.column("own_turn").to_numpy() == table.column("turn").to_numpy())
    a, b = tree_pairs(every.take(left), every.take(right))
    a, b = left[a], right[b]
    kept = close_parities(table.column("parities").combine_chunks(), every.size, a, b)
    return a[kept], b[kept]


def _gatherings(table: pa.Table) -> pa.Table:
    """The members with a possible partner, each with a number that equal gatherings of connected members share."""
    a, b = _possible_pairs(table)
    lowest, before = np.arange(table.num_rows), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        least = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, a, least)
        np.minimum.at(lowest, b, least)
        lowest = lowest[lowest]
    rows = np.unique(np.concatenate([a, b]))
    numbers = np.zeros(table.num_rows, np.uint64)
    np.bitwise_xor.at(numbers, lowest[rows], mixed(table.column("set_id").to_numpy()[rows].view(np.uint64)))
    return table.select(["set_id", "n_shingles", "component", "counts", "parities"]).take(pa.array(rows)).add_column(0, "gathering", pa.array(numbers[lowest[rows]].view(np.int64)))


def _joining_links(table: pa.Table) -> pa.Table:
    """Links between similar sets, each of which joins two groups that no earlier link of this task connects."""
    ids, sets = table.column("set_id").to_pylist(), table.column("shingles").to_pylist()
    component, size = table.column("component").to_numpy(), table.column("n_shingles").to_numpy()
    every = Members(points(table.column("counts")), size, size, component, component)
    group = np.unique(component, return_inverse=True)[1].tolist()
    above = list(range(len(group)))

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    a, b = tree_pairs(every, every)
    a, b = a[a < b], b[a < b]
    kept = close_parities(table.column("parities").combine_chunks(), size, a, b)
    links = []
    for i, j in zip(a[kept].tolist(), b[kept].tolist(), strict=True):
        x, y = top(group[i]), top(group[j])
        if x != y and alike(sets[i], sets[j]):
            above[x] = y
            links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _stored_sets(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of the rows with the `wanted` keys, once for each set."""
    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, at, ids in _parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())], ["set_id", "shingles"])

    rows = keyed.where(may_hold(wanted, "row_key")).join(wanted, "row_key")
    return rows.mapInArrow(stored, "set_id long, shingles binary").dropDuplicates(["set_id"])
