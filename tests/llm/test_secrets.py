"""Credential search against plain regular expressions over whole texts. All credentials here are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.secrets import KINDS, checksum_62, find_secrets, redact_secrets, scan

PLAIN = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": ("(AKIA[A-Z0-9]+)", 1, 20),
    "hex": ("([0-9a-f]+)", 1, 24),
}


def plain(text):
    return sorted((m.start(), list(KINDS).index(kind), m.end()) for kind, (pattern, group, least) in PLAIN.items() for m in re.finditer(pattern, text) if len(m[group]) >= least)


PARTS = st.sampled_from(["password", "PassWd", "ſecret", "secret", "toKen", "token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "akia", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "0a1b", "é", "İ", "\n", "x", "==", "zzzzzz"])


@settings(max_examples=600, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_same_spans_as_plain_expressions(text):
    assert [x for x in scan(text) if x[1] < 3] == plain(text)


def test_checksum_decides():
    body = "zQWBuTSOoRi4A9spHcVY5ncnsDkxkJ"  # a published example of the format, revoked long ago
    assert checksum_62(body) == "0mLq17"
    right, wrong = f"see ghp_{body}0mLq17.", f"see ghp_{body}0mLq18."
    assert scan(right) == [(4, 3, 44)] and scan(wrong) == []


def test_rows(spark):
    docs = spark.createDataFrame([(1, "token = abcdef1", 7), (1, "token = abcdef1", 7), (None, None, 8), (3, "", None), (4, "x" * 300_000 + " secret:zzzzzzz", 1)], "doc_id long, text string, spans int")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect())
    assert found == [(0, []), (1, [("assign", 0, 15)]), (1, [("assign", 0, 15)]), (3, []), (4, [("assign", 300_001, 300_015)])]
    clean = {(r.doc_id, r.text and r.text[-9:], r.spans) for r in redact_secrets(docs).collect()}
    assert clean == {(1, "[assign]", 7), (None, None, 8), (3, "", None), (4, " [assign]", 1)}
    assert find_secrets(docs.limit(0)).count() == 0
