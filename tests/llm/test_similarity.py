"""Similar documents and repeated lines against brute force over small made-up corpora."""

import random
import re

import pyarrow as pa
import pytest

from adlens.llm import jaccard_join
from adlens.llm.jaccard_join import _gatherings, dealt, jaccard_components, one_of_each_group, summaries
from adlens.llm.line_dedup import NEAR_WORDS, drop_repeated_lines

WORDS = [f"w{i}" for i in range(60)]


def edited(text, rng, edits):
    words = text.split(" ")
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i:i + 1] = rng.choice([[], [rng.choice(WORDS)], [words[i], rng.choice(WORDS)]])
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    bases = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([3, 9, 14, 40, 90, 300]))) for _ in range(25)]
    texts = [edited(rng.choice(bases), rng, rng.choice([0, 0, 1, 1, 2, 4])) for _ in range(140)]
    texts += [None, "", "  \n ", "One two", "one  TWO", "Ünd a b c d e", "ünd a b c d e", "x " * 30_000]
    return [*enumerate(texts), (3, texts[3]), (None, "one two")]


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_match_brute_force(spark, rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = sorted(((d if d is not None else -1), len(s), least[g]) for (d, _), s, g in zip(rows, sets, group))
    docs = spark.createDataFrame([(d, t, "own") for d, t in rows], "doc_id long, text string, component_id string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id) for r in jaccard_components(docs).collect())
    assert got == want
    kept = [r.doc_id for r in one_of_each_group(docs).collect()]
    assert {d for d in kept if d is not None} >= {w[2] for w in want if w[1] and w[2] is not None and w[0] == w[2]} - {None}
    assert len(kept) < len(rows) and jaccard_components(docs.limit(0)).count() == 0


def test_large_blocks_are_split(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 10)
    schema = "shingle long, set_id long, n_shingles long, reach long, component long"
    members = [(1, i, 100, 100, i) for i in range(95)]  # similar for all that is known
    members += [(2, i, 100, 85, i) for i in range(95, 300)]  # 15 shingles of their own before the common ones
    members += [(3, i, 100, 100, 300 + i // 399) for i in range(300, 400)]  # linked but for one
    tasks: dict = {}
    for r in dealt(spark.createDataFrame(members, schema)).collect():
        tasks.setdefault((r.shingle, r.part, r.turn), []).append(r)
    assert {shingle for shingle, _, _ in tasks} == {1, 3} and max(map(len, tasks.values())) <= 20
    met = {frozenset((a.set_id, b.set_id)) for (_, part, turn), task in tasks.items() for a in task if a.chosen and a.own_part == part for b in task if b.own_turn == turn and a.component != b.component}
    assert met == {frozenset((a, b)) for a in range(95) for b in range(a)} | {frozenset((399, b)) for b in range(300, 399)}
    test_components_match_brute_force(spark, rows)


def test_texts_on_one_template(spark):
    """Made-up texts with 78 to 96% of a template: some pairs are similar and some are not."""
    rng = random.Random(4)
    template = " ".join(rng.choice(WORDS) for _ in range(200))
    texts = [" ".join(f"own{rng.randrange(30)}" for _ in range(rng.randrange(8, 50))) + " " + template for _ in range(120)]
    test_components_match_brute_force(spark, [*enumerate(texts), (3, texts[3]), (None, texts[5])])


def test_long_texts_are_told_apart(spark):
    """Two made-up texts in five versions each: only versions of one text are compared as sets."""
    rng = random.Random(3)
    bases = [[str(rng.randrange(10**6)) for _ in range(size)] for size in (9_000, 10_000)]
    docs = spark.createDataFrame([(5 * k + i, " ".join([*base[500 * i:], *map(str, range(300 * i))])) for k, base in enumerate(bases) for i in range(5)], "row_key long, text string")
    rows = summaries(docs.coalesce(1)).orderBy("row_key").toArrow().combine_chunks()
    ids, size = rows.column("set_id"), rows.column("n_shingles")
    same = pa.array([0] * len(ids))
    task = {"reach": size, "component": ids, "chosen": pa.array([True] * len(ids)), "own_part": same, "own_turn": same, "part": same, "turn": same}
    for name, values in task.items():
        rows = rows.append_column(name, values)
    found = _gatherings(rows)
    text = {i: number // 5 for number, i in enumerate(ids.to_pylist())}
    gathered: dict = {}
    for gathering, i in zip(found["gathering"].to_pylist(), found["set_id"].to_pylist(), strict=True):
        gathered.setdefault(gathering, set()).add(text[i])
    assert sorted(gathered.values(), key=min) == [{0}, {1}]
    test_components_match_brute_force(spark, [tuple(r) for r in docs.collect()])


def repeats(later, earlier):
    if later == earlier:
        return True
    short, long = sorted((later, earlier), key=len)
    if len(later) < NEAR_WORDS or len(long) - len(short) > 1:
        return False
    if len(short) == len(long):
        return sum(x != y for x, y in zip(later, earlier)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_lines_match_brute_force(spark):
    rng = random.Random(8)
    bases = [" ".join(rng.choice(WORDS[:9]) for _ in range(rng.choice([2, 9, 10, 11, 12, 30]))) for _ in range(18)]
    docs = [(i, "\n".join(rng.choice(["", edited(rng.choice(bases), rng, rng.choice([0, 0, 1, 2]))]) for _ in range(rng.randrange(6)))) for i in range(70)]
    seen, want = [], []
    for number, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.strip(" \t\r").split(" ")
            if words == [""] or not any(repeats(words, s) for s in seen):
                kept.append(line)
            if words != [""]:
                seen.append(words)
        want.append((number, "\n".join(kept)))
    frame = spark.createDataFrame([(*d, 1) for d in docs] + [(900, None, 2)], "doc_id long, text string, n_dropped int")
    got = drop_repeated_lines(frame)
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [*want, (900, None)]
    assert "Python" not in got._jdf.queryExecution().toString()
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_one_word_fewer_before(spark):
    """A ten-word line goes after the same one less a word; a nine-word line stays after a longer one."""
    ten = "a b c d e f g h i j"
    docs = [(1, "a b c d f g h i j", 7, 8, 9), (2, f"{ten}\nnew", 7, 8, 9), (3, "a b c d e f g h i", 7, 8, 9)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, cuts int, row_key int, own int")
    got = drop_repeated_lines(frame)
    assert got.columns == [*frame.columns, "n_dropped"]
    assert sorted(map(tuple, got.collect())) == [(1, docs[0][1], 7, 8, 9, 0), (2, "new", 7, 8, 9, 1), (3, docs[2][1], 7, 8, 9, 0)]
