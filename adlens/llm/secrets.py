"""Finds credentials in whole texts.

One Aho-Corasick pass over a text reports the few places where a credential may lie; regular expressions anchored at
those places decide, and formats with an embedded checksum are accepted only if it is right.
"""

from __future__ import annotations

import itertools
import re
import string
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text import chunks

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, GITHUB, NPM = range(5)
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = 3
SPANS = "array<struct<kind: string, start: long, end: long>>"

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX_RUN = re.compile("[0-9a-f]+")
#: Published token formats: a prefix, 30 random characters, and their CRC-32 in six base-62 digits.
CHECKED = {GITHUB: re.compile("gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), NPM: re.compile("npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")}
BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_automaton = None


def keywords() -> dict[str, int]:
    """Lower-case text that every credential of a kind holds. A run of 24 hexadecimal digits holds four in a row."""
    found = dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), ASSIGN) | {"akia": ACCESS, "npm_": NPM}
    found |= dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), GITHUB)
    return found | {"".join(x): HEX for x in itertools.product("0123456789abcdef", repeat=4)}


def automaton():
    """The keyword automaton, built once in each Python worker."""
    global _automaton
    if _automaton is None:
        import ahocorasick

        _automaton = ahocorasick.Automaton()
        for word, kind in keywords().items():
            _automaton.add_word(word, (kind, len(word)))
        _automaton.make_automaton()
    return _automaton


def checksum_62(text: str) -> str:
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every credential in order, in code points with the end exclusive.

    Within a kind matches don't overlap: the leftmost goes first, and one that is too short still uses up its text.
    """
    found, done = [], [0] * len(KINDS)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # ASCII letters only, so places stay
    for last, (kind, size) in automaton().iter(lowered):
        at = last - size + 1
        if at < done[kind]:
            continue
        if kind == ASSIGN:
            if match := ASSIGNMENT.match(text, at):
                done[kind] = match.end()
                if len(match[2]) >= 6:
                    found.append((at, kind, match.end()))
        elif kind == ACCESS:
            if match := ACCESS_KEY.match(text, at):
                done[kind] = match.end()
                if len(match[0]) >= 20:
                    found.append((at, kind, match.end()))
        elif kind == HEX:
            if not HEX_RUN.match(text, at):
                continue
            while at > done[kind] and text[at - 1] in "0123456789abcdef":
                at -= 1
            done[kind] = HEX_RUN.match(text, at).end()
            if done[kind] - at >= 24:
                found.append((at, kind, done[kind]))
        elif (match := CHECKED[kind].match(text, at)) and checksum_62(match[1]) == match[2]:
            done[kind] = match.end()
            found.append((at, kind, match.end()))
    return sorted(found)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every found span replaced by its kind in square brackets; overlapping spans go together."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`, the credentials of each row's whole text. Null and empty texts have none; rows may repeat."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in chunks(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(t or "")] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every credential in `text` replaced by its kind. A null text stays null."""
    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = [t and redact(t, scan(t)) for t in part.column("text").to_pylist()]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(redacted, docs.schema)
