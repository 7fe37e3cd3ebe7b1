"""Token ids of whole texts through a Hugging Face `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adlens.llm.text import segments, words

END_ID = 1
CACHED_WORDS = 1_500_000
#: Latin letters, perhaps with one full stop or comma: always one token group for the letters and one for the mark.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordMemory:
    """Ids of words seen before; `learn` gives (all ids, how many per word) for new ones.

    The memory is bounded: after `CACHED_WORDS` words it starts afresh.
    """

    def __init__(self, learn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.learn = learn
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, distinct: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that `text.words` describes, and the offsets of each text."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        place = pc.index_in(distinct, value_set=self.known)
        if place.null_count:
            new, known = distinct.filter(place.is_null()), len(self.known)
            ids, lengths = self.learn(new)
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
            missing = place.is_null().to_numpy(zero_copy_only=False)
            place = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).copy()
            place[missing] = known + np.arange(missing.sum())
        row = np.asarray(place)[codes]
        lengths = self.lengths[row]
        return self.ids[segments(self.starts[row], lengths)], np.concatenate([[0], np.cumsum(lengths)])[offsets]


class WordEncoder:
    """Encodes each distinct word once and remembers its ids.

    Exact for vocabularies that drop white space and mark word ends, since no token then reaches over a blank.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.suffix = json.load(file)["model"].get("end_of_word_suffix")
        if not self.suffix:
            raise ValueError(f"{path} has no end-of-word suffix: its tokens may reach over white space")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.suffix)]] = True
        self.marks = self._library([".", ","])[0]
        self.memory = WordMemory(self._learn)

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has."""
        found = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def _one_group_each(self, plain: list[str], size: int = 200) -> tuple[np.ndarray, np.ndarray]:
        """As `_library`, for words of Latin letters: encoded many at a time and cut at the word ends."""
        ids, _ = self._library([" ".join(plain[i:i + size]) for i in range(0, len(plain), size)])
        lengths = np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)
        return (ids, lengths) if len(lengths) == len(plain) else self._library(plain)

    def _learn(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        listed = new.to_pylist()
        plain = [PLAIN_WORD.fullmatch(w) for w in listed]
        bases: dict[str, int] = {}
        row = np.fromiter((bases.setdefault(m[1].lower(), len(bases)) if m else -1 for m in plain), np.int64, len(plain))
        mark = np.fromiter((".,".find(m[2]) if m and m[2] else -1 for m in plain), np.int64, len(plain))
        others = [w for w, m in zip(listed, plain, strict=True) if not m]
        row[row < 0] = len(bases) + np.arange(len(others))
        parts = [self._one_group_each(list(bases)), self._library(others)]
        ids, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        starts, lengths = (np.cumsum(lengths) - lengths)[row], lengths[row]
        ids = ids[segments(starts, lengths)]
        ids = np.insert(ids, np.cumsum(lengths)[mark >= 0], self.marks[mark[mark >= 0]])
        return ids, lengths + (mark >= 0)

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the offsets of each text; each text closes with `end_id` unless that is None."""
        ids, at = self.memory.encode(*words(texts))
        if end_id is None:
            return ids, at
        return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
