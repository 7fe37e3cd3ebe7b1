"""Token-id files: grammar-compressed blocks of documents with random access to each document.

A file is Parquet, one row per block of documents. Re-Pair compression runs within a block: frequent neighbouring ids
are replaced by a new symbol, again and again, and the rules are stored beside the remaining symbols together with the
length that each rule expands to. A document can be decoded alone, since no rule application reaches over its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text import chunks, segments
from adlens.llm.tokens import END_ID, encoder

#: `ends` are 64-bit offsets into `symbols` (16-bit while all fit, else 32-bit); rules are pairs of 32-bit symbols.
BLOCKS = "block long, n_tokens long, first_rule int, doc_ids array<long>, ends binary, symbols binary, rules binary, lengths binary"
DOCUMENTS = "doc_id long, block long, place int, n_tokens long, ids binary"
HASH = np.uint64(0x9E3779B97F4A7C15)


def compress(ids: np.ndarray, at: np.ndarray, first_rule: int, least: int = 16, at_once: int = 4096,
             gain: float = 0.02) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, their offsets for each document, rules): rule k writes symbol `first_rule + k` for a pair of symbols.

    Each pass counts the pairs at all positions and replaces up to `at_once` of the most frequent ones, if they occur
    `least` times or more, the more frequent pair first where two overlap. It ends when a pass saves less than the share `gain`.
    """
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    closes = np.zeros(len(ids), bool)
    closes[at[1:][np.diff(at) > 0] - 1] = True
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        pairs[closes[:-1]] = 0
        seen = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], seen[1:] != seen[:-1]]))
        counts = np.diff(starts, append=len(seen))
        often = np.flatnonzero((counts >= least) & (seen[starts] != 0))
        often = often[np.argsort(-counts[often], kind="stable")[:at_once]]
        if not len(often):
            break
        chosen = seen[starts[often]]
        table = np.full(1 << 16, len(chosen), np.int32)
        table[(chosen * HASH >> np.uint64(48))[::-1]] = np.arange(len(chosen), dtype=np.int32)[::-1]
        rank = table[pairs * HASH >> np.uint64(48)]
        rank[np.append(chosen, np.uint64(0))[rank] != pairs] = len(chosen)
        rank[pairs == 0] = len(chosen)
        taken = rank < len(chosen)
        taken[1:] &= rank[1:] < rank[:-1]
        taken[:-1] &= rank[:-1] <= rank[1:]
        where = np.flatnonzero(taken)
        if len(where) < gain * len(symbols):
            break
        symbols[where] = first_rule + len(rules) + rank[where]
        closes[where] = closes[where + 1]
        left = np.ones(len(symbols), bool)
        left[where + 1] = False
        symbols, closes = symbols[left], closes[left]
        rules = np.concatenate([rules, np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)])
    filled = np.diff(at) > 0
    ends = np.zeros(len(at), np.int64)
    ends[1:][filled] = np.flatnonzero(closes) + 1
    return symbols, np.maximum.accumulate(ends), rules


def expansions(rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids that the rules stand for, one rule after another, and the length of each."""
    texts: list[tuple[int, ...]] = []
    for pair in rules.tolist():
        texts.append(sum(((s,) if s < first_rule else texts[s - first_rule] for s in pair), ()))
    return np.array([i for x in texts for i in x], np.uint32), np.fromiter(map(len, texts), np.int64, len(texts))


def expand(symbols: np.ndarray, ends: np.ndarray, rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Undoes `compress` for the given documents: all ids and their offsets."""
    ids, lengths = expansions(rules, first_rule)
    pool = np.concatenate([np.arange(first_rule, dtype=np.uint32), ids])
    starts = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(lengths) - lengths])
    lengths = np.concatenate([np.ones(first_rule, np.int64), lengths])[symbols]
    return pool[segments(starts[symbols], lengths)], np.concatenate([[0], np.cumsum(lengths)])[ends]


def decode(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `start` to `stop` that one document's symbols stand for.

    The rules' expansion lengths tell where each symbol's ids lie, so only symbols that reach into the range are opened.
    """
    sizes = np.concatenate([np.ones(first_rule, np.int64), lengths])
    ends = np.cumsum(sizes[symbols])
    total = int(ends[-1]) if len(ends) else 0
    start, stop = min(start, total), total if stop is None else min(stop, total)
    ids, at = np.zeros(max(0, stop - start), np.uint32), ends - sizes[symbols]
    while len(symbols):
        inside = (at < stop) & (at + sizes[symbols] > start)
        symbols, at = symbols[inside], at[inside]
        plain = symbols < first_rule
        ids[at[plain] - start] = symbols[plain]
        pairs, at = rules[symbols[~plain].astype(np.int64) - first_rule], at[~plain]
        symbols, at = pairs.ravel(), np.stack([at, at + sizes[pairs[:, 0]]], 1).ravel()
    return ids


def binaries(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """One binary value of little-endian unsigned 32-bit ids for each document or piece."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encodes every text, closes it with the end id, and writes all in ascending (doc_id, text) order.

    A null text counts as empty. Rows of a repeated doc_id are kept, each as a document; a null doc_id comes first.
    Columns other than doc_id and text are ignored.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        first_rule = max(len(encode.ends), END_ID + 1)
        base = TaskContext.get().partitionId() << 32
        for number, part in enumerate(chunks(batches)):
            ids, at = encode.encode(part.column("text"))
            symbols, ends, rules = compress(ids, at, first_rule)
            width = np.uint16 if first_rule + len(rules) <= 1 << 16 else np.uint32
            _, lengths = expansions(rules, first_rule)
            yield pa.RecordBatch.from_arrays([
                pa.array([base + number]), pa.array([len(ids)]), pa.array([first_rule], pa.int32()), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([ends.astype("<i8").tobytes()]), pa.array([symbols.astype(width).tobytes()]), pa.array([rules.astype("<u4").tobytes()]), pa.array([lengths.astype("<u4").tobytes()]),
            ], ["block", "n_tokens", "first_rule", "doc_ids", "ends", "symbols", "rules", "lengths"])

    # Spark samples the range keys to the driver: the start of a text is enough to split a repeated doc_id
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id", F.substring("text", 1, 32)).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def _block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, their offsets for each document, and rules of a stored block."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    width = np.uint16 if row["first_rule"] + len(rules) <= 1 << 16 else np.uint32
    return np.frombuffer(row["symbols"], width), np.frombuffer(row["ends"], "<i8"), rules


def read_document(spark: SparkSession, path: str, doc_id: int, start: int = 0, stop: int | None = None) -> DataFrame:
    """The ids of one document from `start` to `stop`, without decoding any other; a row for each document of that doc_id.

    `n_tokens` counts the ids returned. A range beyond the document's end is cut there; an unknown doc_id gives no row.
    """
    if start < 0 or stop is not None and stop < start:
        raise ValueError("a range must start at 0 or later and not end before its start")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            symbols, ends, rules = _block(row)
            lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
            for place in (i for i, x in enumerate(row["doc_ids"]) if x == doc_id):
                ids = decode(symbols[ends[place]:ends[place + 1]], rules, lengths, row["first_rule"], start, stop)
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id], pa.int64()), pa.array([row["block"]]), pa.array([place], pa.int32()), pa.array([len(ids)]), binaries(ids, np.array([0, len(ids)])),
                ], ["doc_id", "block", "place", "n_tokens", "ids"])

    return spark.read.parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).mapInArrow(found, DOCUMENTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document with its ids; (block, place) follows the order of writing."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, at = expand(*_block(row), row["first_rule"])
            n = len(at) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["block"])), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.diff(at)), binaries(ids, at),
            ], ["doc_id", "block", "place", "n_tokens", "ids"])

    return spark.read.parquet(path).mapInArrow(documents, DOCUMENTS)
