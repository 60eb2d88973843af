"""Repairs the turns of conversations at the least cost, by a Viterbi search
that forgets what is settled.

A repaired conversation alternates between user and assistant, from a user's
turn, which one system turn may precede, to an assistant's. Each turn is kept, given
the role that is due, or deleted, and empty turns may be inserted. The search
follows one survivor for each state: the cheapest way to repair all turns so
far that ends there; one that another could take over for less is given up. Ways are linked backwards in a tree whose nodes count
what refers to them. Once all survivors descend from one node, the edits
up to it can't change any more: they are handed out and forgotten. So a
conversation of any length takes as much memory as its unsettled part.

Of equally cheap ways the one whose edits come first in ASCII order wins. Survivors
have dealt with the same turns, so the edits of none start with all those of another, and
the order of their whole unsettled edits is that of their predecessors, then
of the last step. It is kept as a rank for each survivor, which decides a
tie on complete suffixes without reading them again.

Spark brings each conversation's turns together in order, in one shuffle, and
finds repeated ones by sorting within the same partition. Turns stream
through a task; a very long conversation takes time there but no memory, and can't be
split where its whole repaired text goes into one digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import in_slices

WHITE_SPACE = "\x20\t\n\v\f\r"
SENTENCE_END = (".", "!", "?")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
KEPT_TRUNCATED = 3

# What a repaired conversation holds so far: nothing, a system turn, a user's
# turn last, an assistant's turn last; and where each role leads.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DUE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (NOTHING, ASSISTANT)
LEGAL = {"su", "ua", "au"}

# What it costs at most to go on from the first state as a way in the second one would:
# turns to insert, or a system turn to delete where none may stand.
TAKE_OVER = {
    (NOTHING, SYSTEM): 0, (NOTHING, USER): 3, (NOTHING, ASSISTANT): 0,
    (SYSTEM, NOTHING): 6, (SYSTEM, USER): 3, (SYSTEM, ASSISTANT): 6,
    (USER, NOTHING): 7, (USER, SYSTEM): 3, (USER, ASSISTANT): 3,
    (ASSISTANT, NOTHING): 4, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 3,
}

Step = tuple[int, int, str]


def inserted(state: int, turns: int) -> int:
    """The state after so many inserted turns."""
    for _ in range(turns):
        state = NEXT[state][DUE[state][0]]
    return state


def steps(initial: str, faulty: bool, truncated: bool) -> list[tuple[int, list[Step]]]:
    """For each state that a turn can lead to, the ways there: the state
    before, the cost and the edits. More than two inserts in a row never pay."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before, inserts in product(NEXT, range(3)):
        state = inserted(before, inserts)
        options = [(DELETE, state)]
        if not faulty:
            options.append((REROLE, inserted(state, 1)))
            if initial in NEXT[state]:
                options.append((KEEP, NEXT[state][initial]))
        for edit, after in options:
            cost = inserts * COST[INSERT] + COST[edit] + (KEPT_TRUNCATED if truncated and edit != DELETE else 0)
            way = (cost, INSERT * inserts + edit)
            best[before, after] = min(best.get((before, after), way), way)
    return [(after, [(before, *way) for (before, to), way in best.items() if to == after])
            for after in sorted({to for _, to in best})]


STEPS = {key: steps(*key) for key in product(("s", "u", "a", ""), (False, True), (False, True))}


class Node:
    """The edits of one turn on some way, with the way before them."""

    __slots__ = ("before", "edits", "references", "state", "turn")

    def __init__(self, before: Node | None, state: int, edits: str, turn: tuple[str, str] | None):
        self.before, self.state, self.edits, self.turn = before, state, edits, turn
        self.references = 0
        if before:
            before.references += 1


def dropped(node: Node) -> None:
    """Takes one reference from a node, and from those that only it kept."""
    node.references -= 1
    while not node.references and node.before:
        node = node.before
        node.references -= 1


class Repair:
    """The search over one conversation, turn by turn. ``settled`` edits are
    given out as (edit, role, text), with the new role and no text for deleted turns."""

    def __init__(self):
        self.settled_up_to = Node(None, NOTHING, "", None)
        self.survivors = {NOTHING: (0, 0, self.settled_up_to)}
        self.settled_up_to.references = 1
        self.unsettled, self.look_at = 0, 64

    def add(self, role: str, text: str, faulty: bool, truncated: bool) -> Iterator[tuple[str, str, str]]:
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        found = []
        for after, ways in STEPS[initial, faulty, truncated]:
            options = [(self.survivors[before][0] + cost, self.survivors[before][1], edits, before)
                       for before, cost, edits in ways if before in self.survivors]
            if options:
                found.append((*min(options), after))
        turn = (role, text)
        last, self.survivors = self.survivors, {}
        for rank, (cost, _, edits, before, after) in enumerate(sorted(found, key=lambda f: f[1:3])):
            if any(other[0] + TAKE_OVER[other[4], after] < cost for other in found if other[4] != after):
                continue
            node = Node(last[before][2], before, edits, turn)
            node.references = 1
            self.survivors[after] = (cost, rank, node)
        for _, _, node in last.values():
            dropped(node)
        self.unsettled += 1
        if self.unsettled >= self.look_at:
            yield from self.settle()
            self.look_at = max(64, 2 * self.unsettled)

    def settle(self) -> Iterator[tuple[str, str, str]]:
        """Hands out the edits that all survivors share."""
        way, node = [], next(iter(self.survivors.values()))[2]
        while node is not self.settled_up_to:
            way.append(node)
            node = node.before
        living = {id(node) for _, _, node in self.survivors.values()}
        while way and self.settled_up_to.references == 1 and id(self.settled_up_to) not in living:
            self.settled_up_to = way.pop()
            self.settled_up_to.before = None
            self.unsettled -= 1
            yield from outcome(self.settled_up_to.state, self.settled_up_to.edits, self.settled_up_to.turn)

    def finish(self) -> tuple[int, Iterator[tuple[str, str, str]]]:
        """The least cost, and the edits that weren't settled before."""
        ends = []
        for state, (cost, rank, node) in self.survivors.items():
            for inserts in range(3):
                if inserted(state, inserts) in COMPLETE:
                    ends.append((cost + inserts * COST[INSERT], rank, INSERT * inserts, state, node))
        cost, _, edits, state, node = min(ends, key=lambda e: e[:3])
        way = []
        while node is not self.settled_up_to:
            way.append((node.state, node.edits, node.turn))
            node = node.before
        return cost, (e for step in [*reversed(way), (state, edits, None)] for e in outcome(*step))


def outcome(state: int, edits: str, turn: tuple[str, str] | None) -> Iterator[tuple[str, str, str]]:
    """What a step's edits make of its turn, from the state before them."""
    for edit in edits:
        if edit == KEEP:
            yield edit, *turn
        elif edit == DELETE:
            yield edit, turn[0], ""
        else:
            yield edit, DUE[state], turn[1] if edit == REROLE else ""
        state = inserted(state, 1)


class Conversation:
    """One conversation's repair with its counts, and what is made of the edits."""

    def __init__(self, conversation: object):
        self.id, self.repair = conversation, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first_turn = self.last_turn = self.last_role = None
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct = turn, self.distinct + 1
        if self.last_role is not None and self.last_role + role[:1] not in LEGAL:
            self.illegal += 1
        self.last_role = role[:1]
        end = text.rstrip(WHITE_SPACE)
        blank, truncated = not end, not end.endswith(SENTENCE_END)
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated and not blank and not repeated
        self.write(self.repair.add(role, text, blank or repeated, truncated))

    def write(self, edits: Iterator[tuple[str, str, str]]) -> None:
        for edit, role, text in edits:
            self.audit.append(edit)
            if edit != DELETE:
                self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
                self.empty = False

    def finish(self) -> dict:
        cost, edits = self.repair.finish()
        self.write(edits)
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct
        return {"id": self.id, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
                "truncated": self.truncated, "illegal": self.illegal, "cost": cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def in_order(turns: DataFrame, id_column: str) -> DataFrame:
    """The turns of each conversation together, in order, with ``repeated`` for those
    whose role and text occur before. Both sorts use one shuffle."""
    rows = turns.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    equal = Window.partitionBy("id", "role", "text").orderBy("turn")
    return (rows.repartition("id").withColumn("repeated", F.row_number().over(equal) > 1)
            .sortWithinPartitions("id", "turn", "role", "text", "repeated"))


def repaired_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The repaired conversations: the id, ``position`` from 1, ``role``,
    ``text`` and ``edit`` (K kept, R given another role, I inserted).

    Turns are taken as ``audited`` takes them.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, rows = None, 0, []

        def take(edits: Iterator[tuple[str, str, str]]) -> None:
            nonlocal position
            for edit, role, text in edits:
                if edit != DELETE:
                    position += 1
                    rows.append({"id": current[0], "position": position, "role": role, "text": text, "edit": edit})

        for batch in in_slices(batches):
            schema = pa.schema([("id", batch.schema.field("id").type), ("position", pa.int64()),
                                ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
            for row in batch.to_pylist():
                if current is None or row["id"] != current[0]:
                    if current:
                        take(current[1].finish()[1])
                    current, position = (row["id"], Repair()), 0
                end = row["text"].rstrip(WHITE_SPACE)
                take(current[1].add(row["role"], row["text"], not end or row["repeated"], not end.endswith(SENTENCE_END)))
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
        if current:
            take(current[1].finish()[1])
            yield pa.RecordBatch.from_pylist(rows, schema)

    id_type = turns.schema[id_column].dataType.simpleString()
    found = in_order(turns, id_column).mapInArrow(
        repair, f"id {id_type}, position long, role string, text string, edit string")
    return found.withColumnRenamed("id", id_column)


def audited(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``. Turns are taken by
    their number, null first, then by role and text. Returns per conversation the id, ``gaps``
    (missing turn numbers), the turns whose first fault is to be ``blank``, ``duplicate`` (role and
    text occur before) or ``truncated`` (no full stop, exclamation or question mark at the end),
    ``illegal`` (neighbours whose roles may not follow each other), and the cheapest repair: its
    ``cost``, its edits as letters in ``audit`` (K keep, R other role, D delete, I insert), and the SHA-256
    of the repaired turns, ``role:text`` joined by line feeds.

    Blank and duplicate turns are always deleted. Null roles and texts count as empty, a null id is one
    conversation. ``conversations`` may list further ids: those without turns have
    zeros, no edits and the digest of nothing.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = schema = None
        for batch in in_slices(batches):
            finished = []
            schema = pa.schema([("id", batch.schema.field("id").type), *((c, pa.int64()) for c in COUNTS),
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for row in zip(*(batch[c].to_pylist() for c in ("id", "turn", "role", "text", "repeated")), strict=True):
                if current is None or row[0] != current.id:
                    if current:
                        finished.append(current.finish())
                    current = Conversation(row[0])
                current.add(*row[1:])
            yield pa.RecordBatch.from_pylist(finished, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.finish()], schema)

    id_type = turns.schema[id_column].dataType.simpleString()
    found = in_order(turns, id_column).mapInArrow(
        audit, f"id {id_type}, " + "".join(f"{c} long, " for c in COUNTS) + "audit string, repaired_sha256 string")
    if conversations is not None:
        listed = conversations.select(F.col(id_column).alias("listed")).distinct()
        found = (found.join(listed, F.col("id").eqNullSafe(F.col("listed")), "full")
                 .select(F.coalesce("id", "listed").alias("id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS),
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
    return found.withColumnRenamed("id", id_column)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
