"""What the corpus queries return for the test tables, against plain Python over the same rows."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from adlens.llm import queries
from adlens.llm.tokens import default_tokenizer
from tests.llm.test_secrets import PLAIN, plain

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def folder_and_rows(scale, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    return folder, pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def usable(rows):
    return [r for r in rows if r["vec_id"] is not None and r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]


@SCALES
def test_exact_neighbours(spark, scale):
    folder, rows = folder_and_rows(scale, "embeddings")
    vectors = {r["vec_id"]: np.floor(64 * np.array(r["embedding"], float)) for r in usable(rows)}
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    want = set()
    for query in ids[ids % 20 == 0]:
        scores = matrix @ vectors[query]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        want |= {(int(query), rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)}
    got = queries.exact_neighbours(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert want and {tuple(r) for r in got} == want


@SCALES
def test_document_secrets(spark, scale):
    folder, rows = folder_and_rows(scale, "documents")
    want = Counter()
    for r in rows:
        spans = plain(r["text"] or "")
        listed = ",".join(f"{list(PLAIN)[kind]}:{start}:{end}" for start, kind, end in spans)
        want[r["doc_id"], *(sum(kind == k for _, kind, _ in spans) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest()] += 1
    got = queries.document_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert Counter(map(tuple, got)) == want


@SCALES
def test_stored_token_ids(spark, scale):
    folder, rows = folder_and_rows(scale, "documents")
    tokenizer, want, start = Tokenizer.from_file(default_tokenizer()), [], 0
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "")):
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = queries.stored_token_ids(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


@SCALES
def test_document_toxicity(spark, scale):
    folder, rows = folder_and_rows(scale, "documents")
    got = queries.document_toxicity(spark, folder).collect()
    want = Counter((r["doc_id"], zlib.crc32(str("" if r["doc_id"] is None else r["doc_id"]).encode()) % 3 == 1) for r in rows)
    assert Counter((r.doc_id, r.held_out) for r in got) == want
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


@SCALES
def test_document_groups(spark, scale):
    """Every pair of different shingle sets is compared here, and linked ones are joined."""
    folder, rows = folder_and_rows(scale, "documents")
    sets: dict = {}
    for r in rows:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in r["text"] or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        grams = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
        sets.setdefault(grams, []).append(r["doc_id"])
    kinds = list(sets)
    parent = list(range(len(kinds)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    seen: dict = {}  # a doc_id that several rows share joins their groups
    for i, a in enumerate(kinds):
        for j in range(i):
            b = kinds[j]
            if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
        for doc_id in sets[a]:
            if doc_id is not None and a:
                parent[root(i)] = root(seen.setdefault(doc_id, i))
    smallest: dict = {}
    for k, grams in enumerate(kinds):
        smallest[root(k)] = min([smallest.get(root(k), math.inf), *(d for d in sets[grams] if d is not None)])
    want = Counter((d, len(g), smallest[root(k)] if g and d is not None else d) for k, g in enumerate(kinds) for d in sets[g])
    got = queries.document_groups(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want
