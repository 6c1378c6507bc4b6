"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from transit_dw.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def plain_edits(turns: str) -> tuple[int, str]:
    """The cheapest edits, first in ASCII order, by trying all in order of their cost."""
    heap, best = [(0, "", 0, "")], None
    while heap and (best is None or heap[0][0] <= best[0]):
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
            best = cost, audit
        if len(roles) <= len(turns) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if (turn := turns[at]) != "x":
                late = cost + 5 * turn.isupper()
                heapq.heappush(heap, (late, audit + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(heap, (late + 1, audit + "R", at + 1, roles + role))
    return best


def test_edits_are_the_cheapest_and_the_first_in_order():
    pick = random.Random(5)
    short = ["".join(p) for n in range(4) for p in itertools.product("suaoSUAOx", repeat=n)]
    longer = ["".join(pick.choices("suauauaUAox", k=6)) for _ in range(150)]
    for turns in [*short, *longer]:
        assert cheapest_edits(turns) == plain_edits(turns), turns
    assert cheapest_edits("ua" * 600) == (0, "K" * 1200)


def test_conversations_are_audited_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),          # sound
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Two."), (2, 4, "user", " \n"),  # repeated, blank, a gap
        (3, None, "assistant", "Late"), (3, 5, None, None),                                           # nothing sound
        (4, 0, "user", "Why?"), (4, 1, "assistant", "x" * 5_000_000 + "."),                           # a very long text
        (None, 0, "user", "Lost?"), (None, 1, "user", "Found!")]
    turns = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    shown = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert shown == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 3, 5, "KDRD"), 3: (0, 1, 0, 1, 1, 4, "DD"),
                     4: (0, 0, 0, 0, 0, 0, "KK"), None: (0, 0, 0, 0, 1, 1, "KR")}
    repaired = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.turn):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired[2] == [("user", "One?"), ("assistant", "Two.")] and 3 not in repaired
    for conv_id, row in got.items():
        lines = "\n".join(f"{role}:{text}" for role, text in repaired.get(conv_id, []))
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(turns).collect() == repair_conversations(turns).collect() == []
