"""Token files, packing, toxicity and the pipeline: round trips, bounds and held-out quality on small tables."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from adlens.llm import packing, token_files, toxicity
from adlens.llm.tokens import default_tokenizer, encoder

ODD = [(5, "It's 12.5  don't\n\nΑΣ Σ.", 1), (2, None, 2), (None, "", 3), (3, "a" * 9000, 4), (3, "b, c.", 5), (5, "It's 12.5  don't\n\nΑΣ Σ.", 1), (9, "the cat sat on the mat. " * 3000, 6)]


def library_ids(text):
    return [*Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids, 1]


def test_ids_and_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, block int")
    token_files.write_token_files(docs, f"file://{tmp_path}/ids", default_tokenizer())
    rows = token_files.read_token_files(spark, f"file://{tmp_path}/ids").orderBy("block", "place").collect()
    want = sorted(((d, t) for d, t, _ in ODD), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [(d, library_ids(t)) for d, t in want]
    for doc_id in {d for d, _ in want if d is not None}:
        for start, stop in ((0, None), (1, 3), (2, 1 << 40)):
            alone = token_files.read_document(spark, f"file://{tmp_path}/ids", doc_id, start, stop).orderBy("block", "place").collect()
            assert [np.frombuffer(r.ids, "<u4").tolist() for r in alone] == [library_ids(t)[start:stop] for d, t in want if d == doc_id]
    assert token_files.read_document(spark, f"file://{tmp_path}/ids", -77).count() == 0


def test_repeated_pairs_shrink():
    ids, at = encoder(default_tokenizer()).encode(pa.array(["to be or not to be " * 400, "", "to be"]))
    symbols, ends, rules = token_files.compress(ids, at, 50_000)
    assert len(symbols) < len(ids) / 5
    again, offsets = token_files.expand(symbols, ends, rules, 50_000)
    assert (again == ids).all() and (offsets == at).all()
    _, lengths = token_files.expansions(rules, 50_000)
    for start, stop in ((0, None), (1000, 1007), (0, 1), (len(ids), None), (5, 5)):
        part = token_files.decode(symbols[:ends[1]], rules, lengths, 50_000, start, stop)
        assert part.tolist() == ids[:at[1]][start:stop].tolist()


def test_pairs_count_at_every_position():
    for shift in range(3):  # made-up ids: the pair (7, 8) comes at every third position, all other ids once
        ids = np.arange(1000, 1300, dtype=np.uint32)
        ids[shift::3][:99], ids[shift + 1::3][:99] = 7, 8
        symbols, _, rules = token_files.compress(ids, np.array([0, 300]), 50_000)
        assert rules.tolist() == [[7, 8]] and len(symbols) == 201


def test_packing(spark):
    rng = random.Random(2)
    for sizes in ([rng.randint(1, 100) for _ in range(500)], [60] * 9 + [41, 40, 20, 39], [100, 1], []):
        bins = packing.local_search(packing.best_fit(sizes, 100), sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in b) <= 100 for b in bins) and len(bins) <= 1.1 * max(sum(sizes) / 100, sum(s > 50 for s in sizes)) + 1
    assert len(packing.local_search([[0, 1], [2, 3], [4]], [50, 10, 50, 10, 80], 100)) == 2  # only exchanges empty a bin here
    sizes = [rng.randint(1000, 2000) for _ in range(2000)]
    fitted = packing.best_fit(sizes, 4096)
    assert len(packing.local_search([list(b) for b in fitted], sizes, 4096)) <= 0.98 * len(fitted)
    clash = packing.pack(spark.createDataFrame([(1, "x", 30, None), (1, "x", 30, None), (2, "y", None, True)], "shard int, row string, length int, full boolean"), 50)
    assert clash.columns == ["shard", "row", "length", "full", "sequence_id", "offset"] and clash.select("sequence_id").distinct().count() == 2
    rows = packing.packed_documents(spark.createDataFrame(ODD, "doc_id long, text string, sequence_id int"), default_tokenizer()).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (t, p, _) in zip(places, places[1:]):
        assert (p == o + n) if s == t else p == 0
    assert max(o + n for _, o, n in places) <= 4096 and sum(r.length for r in rows) == sum(len(library_ids(t)) for _, t, _ in ODD)


def test_toxicity_from_document_labels(spark):
    """Made-up documents: those with one of two made-up insults are labelled."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("lor", "mip", "sun", "dol") for b in ("em", "ar", "ix", "ov", "ut")]
    rows = []
    for i in range(900):
        sentences = [" ".join(rng.choices(words, k=8)) + "." for _ in range(6)]
        if i % 5 == 0:
            sentences[3] = sentences[3].replace(" ", rng.choice([" zgrumf ", " Blarky "]), 1)
        rows.append((i, " ".join(sentences), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    held = toxicity.score_documents(table, model).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in held]) > 0.98
    flagged = [s.text for r in held for s in r.sentences]
    assert flagged and np.mean(["zgrumf" in t or "Blarky" in t for t in flagged]) > 0.95
    long = table.where("doc_id < 600").selectExpr("doc_id", "concat(text, repeat(' lorem ipsum.', 2000)) AS text")
    assert len(toxicity.labelled_sample(long, table).toxic) == 600  # long texts take part with a passage
    odd = toxicity.score_documents(spark.createDataFrame([(1, None, 1), (None, "", 2)], "doc_id long, text string, score int"), model)
    assert [r.score for r in odd.collect()] == [0.0, 0.0]


def test_pipeline_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0.7 * count < docs.count() <= count, name
    assert docs.where("n_chars <> length(text)").count() == 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
