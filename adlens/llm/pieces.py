"""SentencePiece ids of whole texts, and back, with a streaming Viterbi search.

The search keeps, for every position in a window as long as the longest piece, the piece that the best segmentation of
the text so far ends with. Once the surviving paths agree on a boundary everything before it is final and leaves the
window, so memory doesn't grow with the text.

For byte-pair models the best segmentation is the one that merging would give. Whether two pieces may stand side by side
is decided by replaying the merges next to their border; exactly one piece fits after each prefix.

What stands between spaces is mostly short. The short units of a chunk are searched side by side, one position of all of
them at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adlens.llm.text import CHUNK_BYTES, chunks, segments

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_PAIRS = 1_000_000
#: Slots for answers whether two pieces may be neighbours; a later pair takes the slot of an earlier one.
PAIR_SLOTS = 1 << 21
#: Units of up to so many characters are searched side by side, so many at a time.
SHORT, UNITS_AT_ONCE = 64, 20_000
_codecs: dict[str, PieceCodec] = {}


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Encoder and decoder of one byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        self.score = {names[i]: model.get_score(i) for i in range(size) if not special[i]}
        self.bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.number = {}
        #: For each piece its two halves in the last merge, and when that merge comes: the lowest score on the way there.
        self.halves: dict[str, tuple[str, str]] = {}
        self.time: dict[str, float] = {}
        for i in sorted((i for i in range(size) if not special[i]), key=lambda i: len(names[i])):
            if len(names[i]) == 1 or self._split(names[i]):
                self.number[names[i]] = i
        self.longest = max(map(len, self.number))
        self.text = [bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in range(size)]
        self.fits: dict[tuple[str, str], bool] = {}
        self.names, self.sizes = names, np.ones(size, np.int64)
        self.sizes[list(self.number.values())] = [len(piece) for piece in self.number]
        self.pairs = np.full(PAIR_SLOTS, -1, np.int64)
        self._plant()

    def _plant(self) -> None:
        """Notes the pieces as a tree of characters: a step is a node and the next character, its place is the node it leads to."""
        steps: dict[int, int] = {}
        ends = {}
        for piece, i in self.number.items():
            node = 0
            for character in piece:
                node = steps.setdefault(node << 21 | ord(character), len(steps) + 1)
            ends[node] = i
        self.steps = pd.Index(np.fromiter(steps, np.int64, len(steps)))
        self.ends = np.zeros(len(steps) + 1, np.int32)
        self.ends[list(ends)] = list(ends.values())

    def _split(self, piece: str) -> bool:
        """Notes how merging builds a piece from its characters; false if it never does."""
        parts, time = list(piece), 0.0
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                return False
            time, at = min(time, best), -at
            halves = (parts[at], parts[at + 1])
            parts[at:at + 2] = ["".join(halves)]
        self.halves[piece], self.time[piece] = halves, time
        return True

    def _border_stays(self, left: str, right: str) -> bool:
        """Whether merging keeps the border between two pieces: no merge over it comes before those that use up its sides."""
        inner, outer = [left], [right]
        while inner[-1] in self.halves:
            inner.append(self.halves[inner[-1]][1])
        while outer[-1] in self.halves:
            outer.append(self.halves[outer[-1]][0])
        i, j = len(inner) - 1, len(outer) - 1
        while True:
            over = self.score.get(inner[i] + outer[j], -np.inf)
            next_left = self.time[inner[i - 1]] if i else -np.inf
            next_right = self.time[outer[j - 1]] if j else -np.inf
            if over > -np.inf and over > next_left and over >= next_right:
                return False
            if not i and not j:
                return True
            if next_left >= next_right:
                i -= 1
            else:
                j -= 1

    def stream(self, characters: str) -> Iterator[list[int]]:
        """Ids in final portions, each given as soon as all open paths agree on it."""
        number, fits, longest = self.number, self.fits, self.longest
        last: list[str] = [""]  # last[i]: the piece that ends i characters after `start`
        start, position, total = 0, 0, len(characters)
        while position < total:
            position += 1
            for begin in range(max(start, position - longest), position):
                piece = characters[begin:position]
                if piece in number:
                    before = last[begin - start]
                    if not before:
                        break
                    pair = (before, piece)
                    stays = fits.get(pair)
                    if stays is None:
                        if len(fits) > CACHED_PAIRS:
                            fits.clear()
                        stays = fits[pair] = before not in number or self._border_stays(before, piece)
                    if stays:
                        break
            else:
                piece = characters[position - 1]
            last.append(piece)
            if position - start >= 8 * longest or position == total:
                agreed = {position - k for k in range(longest if position < total else 1)}
                while len(agreed) > 1:  # the furthest path steps back until one boundary is left
                    furthest = max(agreed)
                    agreed = agreed - {furthest} | {furthest - len(last[furthest - start])}
                final = at = agreed.pop()
                pieces = []
                while at > start:
                    pieces.append(last[at - start])
                    at -= len(pieces[-1])
                if final > start:
                    yield [i for p in reversed(pieces) for i in ((number[p],) if p in number else [self.bytes[b] for b in p.encode("utf-8", "replace")])]
                    last = last[final - start:]
                    start = final

    def _neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps the border between each two pieces; 0 stands for a character without a piece."""
        pair = left.astype(np.int64) * len(self.names) + right
        slot = pair * 0x1E3779B97F4A7C15 >> 40 & PAIR_SLOTS - 1
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            asked, back = np.unique(pair[new], return_inverse=True)
            halves = zip(*(x.tolist() for x in np.divmod(asked, len(self.names))), strict=True)
            stays = np.fromiter((not a or self._border_stays(self.names[a], self.names[b]) for a, b in halves), np.int64, len(asked))
            known[new] = self.pairs[slot[new]] = (asked << 1 | stays)[back]
        return known & 1 == 1

    def _side_by_side(self, units: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of short units, the longest first, and how many each has."""
        characters = np.frombuffer("\0".join([*units.to_numpy(zero_copy_only=False), ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        # ending[k, i]: the piece of k + 1 characters that ends before character i
        ending = np.zeros((self.longest, len(characters) + 1), np.int32)
        begin, node = np.arange(len(characters)), np.zeros(len(characters), np.int64)
        for k in range(self.longest):
            inside = begin + k < len(characters)
            begin, node = begin[inside], node[inside]
            node = self.steps.get_indexer(node << 21 | characters[begin + k]) + 1
            begin, node = begin[node > 0], node[node > 0]
            ending[k, begin + k + 1] = self.ends[node]

        last = np.zeros(len(characters) + 1, np.int32)
        longer = len(units) - np.cumsum(np.bincount(lengths))
        for position in range(1, len(longer)):
            at = starts[:longer[position - 1]] + position
            for k in range(min(position, self.longest), 0, -1):
                piece = ending[k - 1, at]
                fits = piece > 0
                if k < position:
                    fits[fits] = self._neighbours(last[at[fits] - k], piece[fits])
                last[at[fits]] = piece[fits]
                at = at[~fits]

        chosen = np.zeros(len(characters) + 1, bool)
        at, start = starts + lengths, starts
        while len(at):
            at, start = at[at > start], start[at > start]
            chosen[at] = True
            at = at - self.sizes[last[at]]
        places = np.flatnonzero(chosen)
        ids, number = last[places], np.ones(len(places), np.int64)
        bare = np.flatnonzero(ids == 0)
        if len(bare):  # characters without a piece are spelt in bytes
            spelt = [[self.bytes[b] for b in chr(c).encode("utf-8", "replace")] for c in characters[places[bare] - 1].tolist()]
            number[bare] = [len(x) for x in spelt]
            first = np.cumsum(number) - number
            ids = np.repeat(ids, number)
            ids[segments(first[bare], number[bare])] = [i for x in spelt for i in x]
        total = np.concatenate([[0], np.cumsum(number)])
        return ids, total[np.searchsorted(places, starts + lengths, "right")] - total[np.searchsorted(places, starts, "right")]

    def _joined(self, units: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that are made of the units with these numbers, and the offsets of each text."""
        lengths = pc.utf8_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        units, lengths = units.take(pa.array(order)), lengths[order]
        long = int((lengths > SHORT).sum())
        streamed = [np.array([i for portion in self.stream(unit) for i in portion], np.int32) for unit in units.slice(0, long).to_pylist()]
        found = [(np.concatenate([np.zeros(0, np.int32), *streamed]), np.array([len(x) for x in streamed], np.int64))]
        found += [self._side_by_side(units.slice(i, UNITS_AT_ONCE), lengths[i:i + UNITS_AT_ONCE]) for i in range(long, len(units), UNITS_AT_ONCE)]
        ids, number = (np.concatenate(x) for x in zip(*found, strict=True))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes = place[codes]
        lengths = number[codes]
        return ids[segments((np.cumsum(number) - number)[codes], lengths)], np.concatenate([[0], np.cumsum(lengths)])[offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the offsets of each text.

        No piece has a space behind another character, so what follows a run of spaces is encoded once for all texts given.
        """
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", SPACE), ""))
        units = pc.split_pattern(texts, SPACE)
        counts = pc.list_value_length(units).to_numpy(zero_copy_only=False)
        coded = units.flatten().dictionary_encode()
        blank = pc.index(coded.dictionary, "").as_py()
        codes, offsets = coded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        blanks = np.concatenate([[0], np.cumsum(codes == blank)])
        if ((blanks[offsets[1:]] - blanks[offsets[:-1]]) > 1).any():  # runs of spaces belong to what follows them
            listed = [UNIT.findall(t) for t in texts.to_pylist()]
            coded = pa.array([u for x in listed for u in x], pa.string()).dictionary_encode()
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int64)
            return self._joined(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), offsets)
        kept = codes != blank
        return self._joined(pc.binary_join_element_wise(SPACE, coded.dictionary, ""), codes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets])

    def decode(self, ids: np.ndarray) -> str:
        """The text of an id sequence; bytes that form no character become replacement characters."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once in each Python worker."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def _with_column(frame: DataFrame, name: str, kind: str) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in frame.schema.fields) + f"{name} {kind}"


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The rows of `docs` with `piece_ids`, the ids of the whole `text`; null and empty texts have none.

    Rows may repeat. An own column named piece_ids is replaced.
    """
    docs = docs.drop("piece_ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=CHUNK_BYTES // 4):
            ids, at = codec(model).encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))], [*part.schema.names, "piece_ids"])

    return docs.mapInArrow(encoded, _with_column(docs, "piece_ids", "array<int>"))


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """The rows with `decoded`, the text of their `piece_ids`; null ids give null."""
    rows = rows.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(model).decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("piece_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decoded, _with_column(rows, "decoded", "string"))
