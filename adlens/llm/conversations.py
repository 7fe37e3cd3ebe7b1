"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given to the wrong speaker.

A repaired conversation is an optional system turn followed by one or more pairs of user and assistant, or nothing. The
turns are read like the words of that grammar by a generalised LR parser that may also delete, rerole and insert turns. Its
graph-structured stack holds one top for each parser state; tops of the same state are merged into the cheapest, and of
equally cheap ones into the one whose edits come first in the alphabet. Tops point back to the tops they came from, so the
edits of the best parse are read off at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Parser states: nothing read yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Move(NamedTuple):
    """Edits that read one turn: their letters, cost and next state, and the roles written before and for the turn."""

    edits: str
    cost: int
    state: int
    inserted: str
    role: str | None  # None deletes the turn, an empty role keeps its own


@lru_cache(maxsize=None)
def moves(state: int, initial: str, fault: int) -> tuple[Move, ...]:
    """All useful ways past a turn. Deleting before inserting costs the same as the reverse and comes first in the alphabet."""
    found = [Move(DELETE, DELETE_COST, state, "", None)]
    if fault in (BLANK, DUPLICATE):
        return tuple(found)
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if state == START and initial == "s":
        found.append(Move(KEEP, extra, SYSTEM, "", ""))
    for before, cost, inserted, at in (("", 0, "", state), (INSERT, INSERT_COST, ROLES[AFTER[state]], AFTER[state])):
        wanted = AFTER[at]
        if initial == ROLES[wanted][0]:
            found.append(Move(before + KEEP, cost + extra, wanted, inserted, ""))
        found.append(Move(before + REROLE, cost + extra + REROLE_COST, wanted, inserted, ROLES[wanted]))
    return tuple(found)


class Top(NamedTuple):
    """The top of a stack: its state and cost, the edits since the top below, and a running hash of the repaired text."""

    state: int
    cost: int
    edits: str
    below: Top | None
    text: Any

    def audit(self) -> str:
        edits, top = [], self
        while top is not None:
            edits.append(top.edits)
            top = top.below
        return "".join(reversed(edits))


def _written(text: Any, *lines: bytes) -> Any:
    joined = b"\n".join(lines)
    if text is None:
        return sha256(joined)
    text = text.copy()
    text.update(b"\n" + joined)
    return text


class Conversation:
    """One conversation's faults and stacks while its turns pass by. No text is held."""

    def __init__(self) -> None:
        self.tops = [Top(START, 0, "", None, None)]  # by their edits so far, in alphabetical order
        self.faults = [0, 0, 0, 0]
        self.illegal = self.distinct = 0
        self.initial: str | None = None
        self.first = self.last = None

    def read(self, turn: int | None, role: str, text: bytes, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        best: dict[int, tuple[int, int, str, Move]] = {}
        for place, top in enumerate(self.tops):
            for move in moves(top.state, initial, fault):
                option = (top.cost + move.cost, place, move.edits, move)
                if move.state not in best or option < best[move.state]:
                    best[move.state] = option
        tops = []
        for cost, place, edits, move in sorted(best.values(), key=lambda option: option[1:3]):
            below = self.tops[place]
            lines = [f"{move.inserted}:".encode()] if move.inserted else []
            if move.role is not None:
                lines.append(f"{move.role or role}:".encode() + text)
            tops.append(Top(move.state, cost, edits, below, _written(below.text, *lines) if lines else below.text))
        self.tops = tops

    def plan(self) -> tuple:
        ends = []
        for place, top in enumerate(self.tops):
            missing = {START: [], SYSTEM: ["user", "assistant"], USER: ["assistant"], ASSISTANT: []}[top.state]
            ends.append((top.cost + INSERT_COST * len(missing), place, missing))
        cost, place, missing = min(ends)
        top = self.tops[place]
        text = _written(top.text, *(f"{role}:".encode() for role in missing)) if missing else top.text or sha256()
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.faults[1:], self.illegal, cost, top.audit() + INSERT * len(missing), text.hexdigest()


def _ordered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with nulls in role and text as one blank."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its faults and the cheapest edits that repair it.

    Turns count in the order of `turn`, nulls first, then role and text. Each has at most one fault: `blank` (nothing but
    white space), `duplicate` (role and text occurred earlier) or `truncated` (doesn't end in a full stop, exclamation mark
    or question mark). `gaps` counts missing turn numbers and `illegal` neighbours that may not follow each other. The
    `audit` has a letter for each edit: Keep, Rerole, Delete, Insert. `repaired_sha256` is the hash of the repaired
    `role:text` lines. Null ids form a conversation; other columns are ignored.

    A hash of a text can't be computed in parts, so one task reads a conversation, yet it streams the turns and holds only
    the letters and links of the stacks.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    bare = F.rtrim("text", F.lit(SPACE))
    fault = F.when(bare == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    rows = _ordered(turns).repartition("conv_id").withColumn("copy", F.row_number().over(earlier)).withColumn("fault", fault)
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select("conv_id", "turn", "role", F.col("text").cast("binary").alias("text"), "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(field.split()[0] for field in PLAN.split(", "))]

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, done, id_type = None, None, [], None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        done.append((current, *conversation.plan()))
                    current, conversation = conv_id, Conversation()
                conversation.read(*turn)
            if done:
                yield _batch(done, names, id_type)
                done = []
        if conversation is not None:
            yield _batch([(current, *conversation.plan())], names, id_type)

    return rows.mapInArrow(planned, f"conv_id {kind}, {PLAN}")


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, turn, role, text, edit), turns numbered from 0.

    `plans` are those of `repair_plans` for the same turns.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = _ordered(turns).select("conv_id", F.row_number().over(order).alias("n"), "role", "text")
    steps = F.regexp_extract_all("audit", F.lit("I*[KRD]|I+$"), F.lit(0))
    edits = plans.select("conv_id", F.posexplode(steps).alias("before", "edits")).select("conv_id", (F.col("before") + 1).alias("n"), "edits")
    letters = F.filter(F.split("edits", ""), lambda edit: ~edit.isin("", DELETE))
    joined = edits.alias("e").join(rows.alias("r"), F.expr("e.conv_id <=> r.conv_id and e.n = r.n"), "left").select("e.conv_id", "e.n", "role", "text", F.posexplode(letters).alias("k", "edit"))
    placed = joined.withColumn("turn", F.row_number().over(Window.partitionBy("conv_id").orderBy("n", "k")) - 1)
    # only the first turn can be a kept system turn; it shifts the turns of the user by one
    system = F.max((F.col("turn") == 0) & (F.col("edit") == KEEP) & F.startswith("role", F.lit("s"))).over(Window.partitionBy("conv_id"))
    speaker = F.when((F.col("turn") + system.cast("int")) % 2 == 0, "user").otherwise("assistant")
    return placed.select("conv_id", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(speaker).alias("role"), F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"), "edit")
