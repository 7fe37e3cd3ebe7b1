"""Toxicity by multiple-instance learning: only documents carry labels, yet single sentences get scores.

A document counts as toxic when at least one sentence is. The model scores each sentence from its words and combines the
scores by noisy-or, 1 - (1 - s1)(1 - s2)...; fitting that product to the document labels teaches the sentence scores,
which then locate the offending sentences.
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

from adlens.llm.text import chunks, words

FEATURES = 1 << 18
#: Bounds of the labelled sample that the model is fitted on: documents of either label, and characters of each.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 6000, 20_000
FLAGGED = 0.5
SCORES = "score double, sentences array<struct<first_word: int, last_word: int, score: double, text: string>>"


def word_features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, offsets for each word): the word without outer marks and its beginnings of 4, 5 and 6 letters."""
    bare = pc.utf8_lower(pc.utf8_trim(distinct, characters=".,;:!?\"'()[]*$#%&|-"))
    forms = [bare, *(pc.utf8_slice_codeunits(bare, 0, n) for n in (4, 5, 6))]
    # an inner form is marked with its length, so that a short whole word is no beginning
    hashed = [pd.util.hash_array(pc.binary_join_element_wise(x, str(k), "|").to_numpy(zero_copy_only=False), categorize=False) % FEATURES for k, x in enumerate(forms)]
    return np.stack(hashed, 1).astype(np.int64)


@dataclass
class Bags:
    """Sentences of many documents: `codes` number the distinct words, `sentences` and `documents` are start offsets.

    `counts` is 0 where a word only repeats the word before it, else 1.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray


def bags(texts: pa.Array) -> Bags:
    """Cuts texts after words that end in a full stop, an exclamation mark or a question mark."""
    distinct, codes, offsets = words(texts)
    closing = pc.match_substring_regex(distinct, r"[.!?][\"')\]]*$").to_numpy(zero_copy_only=False).astype(bool)
    starts = np.zeros(len(codes) + 1, bool)
    starts[1:] = closing[codes]
    starts[offsets] = True
    starts[-1] = True
    sentences = np.flatnonzero(starts)
    counts = np.append(1.0, codes[1:] != codes[:-1])[:len(codes)]
    return Bags(distinct, codes, counts, sentences, np.searchsorted(sentences, offsets))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class ToxicityModel:
    """Feature weights and the intercept of the sentence score."""

    weights: np.ndarray
    intercept: float

    def sentence_logits(self, bag: Bags) -> np.ndarray:
        per_word = self.weights[word_features(bag.distinct)].sum(1) if len(bag.distinct) else np.zeros(0)
        return self.intercept + _sums(per_word[bag.codes] * bag.counts, bag.sentences)

    def scores(self, bag: Bags) -> tuple[np.ndarray, np.ndarray]:
        """(score of each sentence, score of each document); a document without words scores 0."""
        logits = np.clip(self.sentence_logits(bag), -30, 30)
        return 1 / (1 + np.exp(-logits)), -np.expm1(-_sums(np.logaddexp(0, logits), bag.documents))


@dataclass
class Sample:
    """Labelled documents as numbered words, for fitting on the driver.

    `features` has a row for each distinct word and `codes` the word numbers in order; `sentences` and `documents` are offsets
    as in `Bags`. Words that only repeat the word before them are left out.
    """

    features: np.ndarray
    codes: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray


def fit(rows: Sample, rounds: int = 150, rate: float = 0.3, sparsity: float = 1e-4) -> ToxicityModel:
    """Maximises the likelihood of the document labels under noisy-or by AdaGrad steps over all given rows; the penalty
    `sparsity` on absolute weights leaves neutral words at zero."""
    model = ToxicityModel(np.zeros(FEATURES), -6.0)
    squares, square = np.full(FEATURES, 1e-8), 1e-8
    of_sentence = np.repeat(np.arange(len(rows.toxic)), np.diff(rows.documents))
    lengths, weight = np.diff(rows.sentences), rows.weight / rows.weight.sum()
    # whole sentences of about a million words are worked on at once, which bounds the memory
    cuts = np.unique(np.append(np.searchsorted(rows.sentences, np.arange(0, len(rows.codes), 1 << 20)), len(lengths)))
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    for _ in range(rounds):
        per_word = model.weights[rows.features].sum(1)
        sums = [_sums(per_word[rows.codes[rows.sentences[a]:rows.sentences[b]]], rows.sentences[a:b + 1] - rows.sentences[a]) for a, b in parts]
        logits = np.clip(model.intercept + np.concatenate([np.zeros(0), *sums]), -30, 30)
        clean = np.exp(-_sums(np.logaddexp(0, logits), rows.documents))  # probability that no sentence is toxic
        pull = np.where(rows.toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0) * weight
        slope = pull[of_sentence] / (1 + np.exp(-logits))
        by_word = np.zeros(len(rows.features))
        for a, b in parts:
            by_word += np.bincount(rows.codes[rows.sentences[a]:rows.sentences[b]], np.repeat(slope[a:b], lengths[a:b]), len(by_word))
        gradient = np.bincount(rows.features.ravel(), np.repeat(by_word, rows.features.shape[1]), FEATURES)
        squares += gradient ** 2
        step = rate / np.sqrt(squares)
        moved = model.weights + step * gradient
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        square += slope.sum() ** 2
        model.intercept += rate * slope.sum() / np.sqrt(square)
    return model


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as word numbers and sentence lengths; the first row of a chunk lists the features of the chunk's words."""
    for part in chunks(batches):
        bag = bags(part.column("text"))
        names = pd.util.hash_array(bag.distinct.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint32).view(np.int32) if len(bag.distinct) else np.zeros(0, np.int32)
        known = np.column_stack([names, word_features(bag.distinct)]).astype(np.int32) if len(names) else np.zeros((0, 5), np.int32)
        kept = np.concatenate([[0], np.cumsum(bag.counts > 0)])
        words_of, ends = names[bag.codes[bag.counts > 0]], kept[bag.sentences]
        numbers = [words_of[ends[a]:ends[b]].tobytes() for a, b in zip(bag.documents[:-1], bag.documents[1:], strict=True)]
        lengths = [np.diff(ends[a:b + 1]).astype(np.int32).tobytes() for a, b in zip(bag.documents[:-1], bag.documents[1:], strict=True)]
        features = [known.tobytes(), *[b""] * (part.num_rows - 1)]
        yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("weight"), *(pa.array(x, pa.binary()) for x in (numbers, lengths, features))], ["toxic", "weight", "words", "sentences", "features"])


def _stored(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The 32-bit numbers in each chunk of a binary column, all rows in a run and not copied."""
    runs = []
    for chunk in column.cast(pa.large_binary()).chunks:
        _, offsets, values = chunk.buffers()
        if len(chunk) and values is not None:
            at = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
            runs.append(np.frombuffer(values, np.uint8)[at[0]:at[-1]].view(np.int32))
    return runs


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Sample:
    """About `per_label` documents of either label, chosen by a hash of doc_id. Tasks number the words; no text reaches the driver.

    Rows without a doc_id, label or text take no part; of repeated labels the largest counts. Of a text over `SAMPLE_CHARS` a
    passage of that length is taken, at a place chosen by a hash. The weights restore the share of toxic documents among all labels.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.least(F.lit(1.0), F.lit(float(per_label)) / F.when(F.col("toxic") == 1, counts.get(1, 1)).otherwise(max(1, sum(counts.values()) - counts.get(1, 0))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"), (1 / share).alias("weight")).where(place < share)
    start = F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    texts = docs.where("text is not null").select("doc_id", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "weight", "text")  # chosen is as small as the sample
    found = rows.mapInArrow(_numbered, "toxic int, weight double, words binary, sentences binary, features binary").toArrow()

    nothing = np.zeros(0, np.int32)
    known_words = np.concatenate([nothing, *_stored(found.column("features"))]).reshape(-1, 5)
    names, first = np.unique(known_words[:, 0], return_index=True)
    codes = np.concatenate([nothing, *(np.searchsorted(names, x).astype(np.int32) for x in _stored(found.column("words")))])
    sizes = pc.binary_length(found.column("sentences")).to_numpy() // 4
    sentences, documents = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (np.concatenate([nothing, *_stored(found.column("sentences"))]), sizes))
    return Sample(known_words[first, 1:].astype(np.int64), codes, sentences, documents, found.column("toxic").to_numpy(), found.column("weight").to_numpy())


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model for `labels` (doc_id, toxic) over the texts of `docs`. Without labels every text scores near 0."""
    rows = labelled_sample(docs, labels)
    return fit(rows) if len(rows.toxic) else ToxicityModel(np.zeros(FEATURES), -6.0)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs` with `score`, the probability that the whole text is toxic, and `sentences` over `FLAGGED`.

    A flagged sentence has its first and last word (counted from 0 over words between white space), its score and its
    text. Null and empty texts score 0. Own columns named score or sentences are replaced.
    """
    docs = docs.drop("score", "sentences")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            bag = bags(part.column("text"))
            by_sentence, by_document = shared.value.scores(bag)
            flagged: list[list[dict]] = [[] for _ in range(part.num_rows)]
            hits = np.flatnonzero(by_sentence >= FLAGGED)
            for k, row in zip(hits.tolist(), (np.searchsorted(bag.documents, hits, side="right") - 1).tolist(), strict=True):
                a, b = int(bag.sentences[k]), int(bag.sentences[k + 1])
                first = a - int(bag.sentences[bag.documents[row]])
                text = " ".join(bag.distinct.take(pa.array(bag.codes[a:b])).to_pylist())
                flagged[row].append({"first_word": first, "last_word": first + b - a - 1, "score": float(by_sentence[k]), "text": text})
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(by_document), pa.array(flagged, kind)], [*part.schema.names, "score", "sentences"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    return docs.mapInArrow(scored, fields + SCORES)
