"""Packs token pieces into as few fixed-length training sequences as it can."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import shared_folder
from adlens.llm.text import chunks
from adlens.llm.token_files import binaries
from adlens.llm.tokens import encoder

CAPACITY = 4096
SHARD_PIECES = 1 << 14
#: Pieces of a bin that are also given in pairs, the largest ones.
MOST_PAIRED = 64
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of `capacity` ids; only the last piece may be shorter.

    A null text counts as empty and gives one piece with the end id. Repeated rows are documents of their own.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for part in chunks(batches):
            ids, at = encode.encode(part.column("text"))
            number = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(len(number)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            cuts = np.append(at[row] + piece * capacity, at[-1])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(np.diff(cuts)), binaries(ids, cuts),
            ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set while a bin with r free places is open
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(i)
        room -= need
        open_bins[room].append(number)
        rooms |= 1 << room
    return bins


def _sums(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What one piece or two can add up to, in ascending order, and the two pieces of each sum (-1 for none)."""
    large = np.argsort(-sizes, kind="stable")[:MOST_PAIRED]
    first, second = np.triu_indices(len(large), 1)
    both = np.concatenate([np.column_stack([np.arange(len(sizes)), np.full(len(sizes), -1)]), np.column_stack([large[first], large[second]])])
    total = np.where(both[:, 1] >= 0, sizes[both].sum(1), sizes[both[:, 0]])
    order = np.argsort(total, kind="stable")
    return total[order], both[order]


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empties the least filled bins by moving and exchanging pieces with fuller ones.

    A bin gives one or two pieces to any bin that is at least as full and has room, for none or one of that bin's pieces. Of
    all such steps the one is taken that moves the most content, found by looking up every possible target's room among the
    sums that the bin can give. So the sum of squared fills rises and the search ends: when no bin has a step left, or when
    there are no more bins than the content needs.
    """
    size, room = np.array(lengths, np.int64), np.array([capacity - sum(lengths[i] for i in b) for b in bins], np.int64)
    home = np.zeros(len(size) + len(bins), np.int64)  # the bin of each piece, then each bin itself for steps that take nothing back
    for number, members in enumerate(bins):
        home[members] = number
    home[len(size):] = np.arange(len(bins))
    back = np.concatenate([size, np.zeros(len(bins), np.int64)])
    spare = len(bins) - -(-int(size.sum()) // capacity)
    for source in np.argsort(-room, kind="stable").tolist():
        while spare > 0 and bins[source]:
            totals, given = _sums(size[bins[source]])
            rows = np.flatnonzero((room[home] > 0) & (room[home] <= room[source]) & (home != source) & (room[home] < capacity))
            fits = np.searchsorted(totals, room[home[rows]] + back[rows], side="right") - 1
            gain = np.where(fits >= 0, totals[fits], 0) - back[rows]
            if not len(rows) or gain.max() <= 0:
                break
            best = int(np.argmax(gain))
            target, taken = int(home[rows[best]]), int(rows[best])
            leaving = [bins[source][i] for i in given[fits[best]].tolist() if i >= 0]
            coming = [taken] if taken < len(size) else []
            bins[source] = [i for i in bins[source] if i not in leaving] + coming
            bins[target] = [i for i in bins[target] if i not in coming] + leaving
            home[leaving], home[coming] = target, source
            room[source] += gain[best]
            room[target] -= gain[best]
            spare -= not bins[source]
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Adds sequence_id and offset: where each row's `length` ids lie in sequences of at most `capacity`, without gaps.

    Rows are dealt at random over shards of about `shard_pieces` rows, each packed by itself; the sequences that stay
    less than full are then taken apart and packed anew across shards. A null length counts as 0; a longer piece than
    `capacity` is an error. Other columns pass through, except that own columns named sequence_id or offset are
    replaced.
    """
    shared_folder(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    own = pieces.columns
    pieces = pieces.select(F.struct(*own).alias("row"), F.coalesce("length", F.lit(0)).cast("long").alias("length")).checkpoint()
    schema = _fields(pieces) + "sequence_id long, offset long, full boolean"

    def dealt(rows: DataFrame, turn: int) -> DataFrame:
        shards = max(1, -(-rows.count() // shard_pieces))

        def packed(key: tuple, table: pa.Table) -> pa.Table:
            lengths = table.column("length").to_pylist()
            if max(lengths, default=0) > capacity:
                raise ValueError(f"a piece is longer than {capacity}")
            bins = local_search(best_fit(lengths, capacity), lengths, capacity)
            base = (turn * shards + key[0].as_py()) << 32
            sequence, offset, full = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), bool)
            for number, members in enumerate(bins):
                ends = np.cumsum([lengths[i] for i in members])
                sequence[members], offset[members], full[members] = base + number, np.append(0, ends[:-1]), ends[-1] >= 0.98 * capacity
            return table.drop_columns(["shard"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).append_column("full", pa.array(full))

        # a row's place in its partition parts repeated rows
        spread = F.pmod(F.xxhash64("row", F.monotonically_increasing_id()), F.lit(shards)).cast("int")
        return rows.withColumn("shard", spread).groupBy("shard").applyInArrow(packed, schema)

    first = dealt(pieces, 1).checkpoint()
    again = dealt(first.where("not full").select("row", "length"), 0)
    return first.where("full").unionByName(again).select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset for all pieces of all documents.

    A training job reads the ids themselves from `token_pieces` and places them by these numbers.
    """
    shared_folder(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def _fields(frame: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in frame.schema.fields)
