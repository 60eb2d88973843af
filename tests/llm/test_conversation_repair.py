"""Conversation repair against a search through all edits. The turns are made up."""

import hashlib
import random
import re

import pytest

from marquee.llm import conversation_repair
from marquee.llm.conversation_repair import COST, DELETE, INSERT, KEEP, REROLE

TEXTS = ["Hello.", "no end", "Yes! ", " \n", "", "Why?"]
ROLES = ["user", "assistant", "system", "tool", ""]


def plain_repair(turns):
    """The cheapest edits, ties in ASCII order, by trying all of them."""
    best = (10 ** 9, "", "")

    def go(at, roles, cost, edits, out, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r in roles)):
                best = min(best, (cost, edits, "\n".join(out)))
        else:
            role, text = turns[at]
            whole = text.rstrip(" \n")
            kept = 0 if whole.endswith((".", "!", "?")) else 3
            go(at + 1, roles, cost + COST[DELETE], edits + DELETE, out, 0)
            if whole and turns[at] not in turns[:at]:
                go(at + 1, [*roles, role], cost + kept, edits + KEEP, [*out, f"{role}:{text}"], 0)
                for r in ("user", "assistant"):
                    go(at + 1, [*roles, r], cost + kept + COST[REROLE], edits + REROLE, [*out, f"{r}:{text}"], 0)
        if inserts < 2:
            for r in ("user", "assistant"):
                go(at, [*roles, r], cost + COST[INSERT], edits + INSERT, [*out, f"{r}:"], inserts + 1)

    go(0, [], 0, "", [], 0)
    return best


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(11)
    return {i: [(draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randint(1, 5))] for i in range(150)}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(i, 2 * n if n else None, role, text, "x") for i, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string").repartition(5)
    ids = spark.createDataFrame([(1,), (1,), (999,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.audited(turns, ids).collect()}
    written = {}
    for r in sorted(conversation_repair.repaired_turns(turns).collect(), key=lambda r: r.position):
        written.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert len(got) == len(conversations) + 2
    for i, found in conversations.items():
        cost, edits, text = plain_repair(found)
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, edits, digest), found
        assert "\n".join(written.get(i, [])) == text
        blank = sum(not t.strip() for _, t in found)
        repeated = sum(bool(t.strip()) and (r, t) in found[:n] for n, (r, t) in enumerate(found))
        assert (got[i].blank, got[i].duplicate) == (blank, repeated)
        assert got[i].gaps == max(0, len(found) - 2)
        assert got[i].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                                     for a, b in zip(found, found[1:], strict=False))
    for i in (999, None):
        assert got[i][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_settled_edits_are_forgotten():
    draw, repair, most = random.Random(1), conversation_repair.Repair(), 0
    edits = []
    for n in range(20_000):
        edits += repair.add(draw.choice(ROLES), f"{n}.", False, False)
        most = max(most, repair.unsettled)
    assert most < 200
    assert len(edits) > 19_000


def test_nulls_and_no_turns(spark):
    schema = "conv_id string, turn long, role string, text string"
    row, = conversation_repair.audited(spark.createDataFrame([(None, None, None, None)], schema)).collect()
    assert row[:8] == (None, 0, 1, 0, 0, 0, 4, "D")
    assert conversation_repair.audited(spark.createDataFrame([], schema)).collect() == []
