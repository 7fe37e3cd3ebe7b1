"""URL rules and templates, conversation repair and hard negatives against brute force on small made-up rows."""

import hashlib
import itertools
import random

import numpy as np

from adlens.llm import conversations, hard_negatives, url_filter

RULES = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "shop.com/ads/"), url_filter.Rule("block", "net/fr/")]


def test_longest_rule_decides(spark):
    urls = [("HTTP://A.Shop.COM/ads/1?x=/y", "a.shop.com", "/ads/1", "shop.com/ads/", "block"), ("https://shop.com/Ads/1", "shop.com", "/Ads/1", "com/", "allow"),
            ("x://myshop.com/ads/", "myshop.com", "/ads/", "com/", "allow"), ("http://shop.com", "shop.com", "", None, "allow"), ("http://a.net#/fr/", "a.net", "", None, "allow"),
            ("no url", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://É.net/fr/ü?", "É.net", "/fr/ü", "net/fr/", "block"), ("a://b://c/d", "b:", "//c/d", None, "allow")]
    rows = spark.createDataFrame([(i, u[0], "own") for i, u in enumerate(urls)], "id int, url string, path string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows, RULES).collect()}
    assert found == {i: u[1:] for i, u in enumerate(urls)}
    assert url_filter.judge_urls(rows.limit(0), RULES).count() == 0


def test_templates_extend_the_rules(spark):
    """A made-up site: its French section is blocked, so the same section without a final slash falls too."""
    urls = [f"http://a.net/fr/{i}" for i in range(30)] + [f"http://a.net/en/{i}" for i in range(30)] + [f"http://b.com/{w}/{i}" for i, w in enumerate(map("".join, itertools.product("abcde", repeat=2)))]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*urls, "http://a.net/fr", "http://a.net//fr/7"]], "url string"), RULES).collect()
    by_url = {r.url: r for r in rows}
    assert by_url["http://a.net//fr/7"].verdict == "block" and by_url["http://a.net//fr/7"].rule is None
    assert all(by_url[u].verdict == "allow" for u in urls if "/fr/" not in u)
    assert {r.template for r in rows if r.host == "b.com"} == {"/*/*"}


def cheapest(turns):
    """Tries all edits of a short conversation: (cost, audit, repaired lines)."""
    seen, options = set(), []
    faults = []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = ["", "u", "a"]
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        for edits in itertools.product("KDua", repeat=len(turns)):
            if any(f in ("b", "d") and e != "D" for f, e in zip(faults, edits)):
                continue
            cost, audit, lines = 0, "", []
            for i, gap in enumerate(gaps):
                if gap:
                    cost, audit = cost + 3, audit + "I"
                    lines.append(("user" if gap == "u" else "assistant", ""))
                if i < len(turns):
                    cost += {"K": 0, "D": 4}.get(edits[i], 3) + (3 if faults[i] == "t" and edits[i] != "D" else 0)
                    audit += edits[i] if edits[i] in "KD" else "R"
                    if edits[i] != "D":
                        lines.append(({"u": "user", "a": "assistant"}.get(edits[i], turns[i][0]), turns[i][1]))
            roles = "".join(role[0] for role, _ in lines)
            rest = roles[1:] if roles[:1] == "s" else roles
            if rest == "ua" * (len(rest) // 2) and (rest or not roles):
                options.append((cost, audit, lines))
    return min(options, key=lambda o: o[:2])


def test_cheapest_repairs(spark):
    rng = random.Random(5)
    talks = [[(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["a.", "b!", "c", " ", "d? "])) for _ in range(rng.randint(1, 4))] for _ in range(150)]
    rows = [(i, n, role, text, 0) for i, talk in enumerate(talks) for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    plans = conversations.repair_plans(turns)
    found = {r.conv_id: r for r in plans.collect()}
    texts = {}
    for r in conversations.repaired_turns(turns, plans).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, talk in enumerate(talks):
        cost, audit, lines = cheapest(talk)
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert texts.get(i, []) == lines
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 3, "user", "Hi."), (None, 7, "assistant", "x" * 100_000), (1, None, "user", "Hi.")]
    plans = {r.conv_id: r for r in conversations.repair_plans(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert tuple(plans[None])[1:8] == (3, 1, 1, 1, 2, 11, "DKDK") and tuple(plans[1])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    assert conversations.repair_plans(spark.createDataFrame([], "conv_id string, turn int, role string, text string")).count() == 0


def negatives(ids, labels, values, anchor, k, percent):
    scores = values @ values[anchor]
    order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
    for p in [i for i in order if labels[i] == labels[anchor]][:k]:
        fits = [i for i in order if labels[i] != labels[anchor] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
        yield from ((ids[anchor], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:k]))


def test_hard_negatives(spark, monkeypatch):
    """Blocks of 16 vectors, many copies of one vector, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 16 * 8 * 6)
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 4, 900)
    values = np.floor(rng.normal(size=(900, 6)) * 9 + 12 * np.eye(6)[labels])
    values[300:600] = values[300]
    ids = np.arange(900) * 3 + (1 << 54)
    odd = [(1, None, [1.0] * 6), (2, 1, None), (3, 1, [1.0, None] * 3), (4, 1, [float("nan")] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([*((int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, values)), *odd], "vec_id long, label int, vector array<double>")
    found = hard_negatives.hard_negatives(table.unionByName(table.limit(5)), table.where("vec_id % 5 = 0"))
    anchors = np.flatnonzero(ids % 5 == 0)
    want = sorted(tuple(map(int, row)) for a in anchors for row in negatives(ids, labels, values, a, 5, 80))
    assert sorted(tuple(map(int, r)) for r in found.collect()) == want and len(want) > 1000
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_hilbert_curve_steps_to_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hard_negatives.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_far_blocks_are_not_read():
    """An anchor's positives lie in its own cluster, so the interval bounds rule out the other blocks of its label."""
    low = np.array([[10.0, 10.0], [-12.0, -12.0], [4.0, 4.0]])
    same, n = np.array([[True, True, False]]), np.array([9, 9, 9])
    assert hard_negatives.needed_blocks(np.array([[1.0, 1.0]]), same, low, low + 1, n, 5, None, 0).tolist() == [[True, False, False]]
    assert hard_negatives.needed_blocks(np.array([[1.0, 1.0]]), same, low, low + 1, n, 5, np.array([[11.0]]), 80).tolist() == [[False, False, True]]
