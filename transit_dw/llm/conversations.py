"""Repair of chat conversations whose turns were lost, repeated, blanked, cut short or given to the wrong speaker.

A sound conversation is an optional system turn and then user and assistant in turn, ending with the
assistant. The cheapest edits that make a conversation sound are found by aligning its turns with
every length of that pattern: keep a turn, give it another speaker, delete it, or insert an empty one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.session import configure_for_scale

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5  #: Costs; ``CUT_SHORT`` is for each truncated turn that stays.
SPEAKERS = ("user", "assistant")
SPACES = " \t\n\v\f\r"
GONE = "x"
NEVER = 1 << 60
#: Conversations of up to so many bytes wait in memory for their edits, longer ones in a temporary file.
SPOOL_BYTES = 1 << 22


def _first_guess(turns: str) -> int:
    """The cost of deleting all faulty turns and giving the others their speakers in order."""
    sound = [t for t in turns if t.islower() and t != GONE]
    sound = sound[: len(sound) // 2 * 2]
    return DELETE * (len(turns) - len(sound)) + REROLE * sum(t != "ua"[i % 2] for i, t in enumerate(sound))


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of making a conversation sound, and the edits' initials in order.

    ``turns`` has a letter per turn: ``s``, ``u`` or ``a`` for system, user or assistant and ``o`` for
    other speakers, in upper case if the turn is truncated, or ``x`` if it must be deleted. The edits
    are K(eep), R(erole), D(elete) and I(nsert); of equally cheap ones the first in ASCII order is given.

    The table is filled from the end, by turns left and places left in the pattern. Both can differ only
    by what the cost of a first guess pays for, so all other cells are left out.
    """
    count, known = len(turns), _first_guess(turns)
    fewer, more = known // DELETE + 1, known // INSERT + 1
    paired, opened = [], []  # the best edit by turns left and places left: within pairs, and before a system turn
    pair_cost, open_cost, low = [], [], 0
    for left in range(count + 1):
        turn = turns[count - left] if left else ""
        speaker, extra = turn.lower(), CUT_SHORT * turn.isupper()
        below, last_pair, last_open = low, pair_cost, open_cost
        low = max(0, left - fewer)
        width = left + more + 1 - low
        pair_cost, open_cost = [NEVER] * width, [NEVER] * width
        paired.append((low, bytearray(width)))
        opened.append((low, bytearray(width)))
        for at in range(width):
            places = low + at
            up = places - below  # the same place one turn later
            cost, edit = (0, 0) if left == places == 0 else (NEVER, 0)
            if left and up < len(last_pair):
                cost, edit = last_pair[up] + DELETE, ord("D")
                start = last_open[up] + DELETE, ord("D")
                if speaker == "s" and places and places % 2 == 0 and last_pair[up] + extra < start[0]:
                    start = last_pair[up] + extra, ord("K")
                open_cost[at], opened[-1][1][at] = start
            if at and pair_cost[at - 1] + INSERT < cost:
                cost, edit = pair_cost[at - 1] + INSERT, ord("I")
            if left and turn != GONE and 0 < up <= len(last_pair):
                fits = speaker == "au"[places % 2 == 0]
                change = last_pair[up - 1] + extra + (0 if fits else REROLE)
                if change < cost:
                    cost, edit = change, ord("K" if fits else "R")
            pair_cost[at], paired[-1][1][at] = cost, edit
    best = min(min(pair_cost[low % 2 :: 2]), min(open_cost))
    ends = [(False, low + i) for i, c in enumerate(pair_cost) if c == best and (low + i) % 2 == 0]
    ends += [(True, low + i) for i, c in enumerate(open_cost) if c == best]

    def read_back(before_system: bool, places: int) -> str:
        left, edits = count, bytearray()
        while left or places:
            first, row = (opened if before_system else paired)[left]
            edit = row[places - first]
            edits.append(edit)
            left -= edit != ord("I")
            if before_system:
                before_system = edit == ord("D")
            else:
                places -= edit != ord("D")
        return edits.decode()

    return best, min(read_back(*end) for end in ends)


class Conversation:
    """One conversation's turns in order, with their faults; the texts wait in a file for the edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.seen = conv_id, [], set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = self.before = None
        self.numbers = 0
        self.turns = SpooledTemporaryFile(SPOOL_BYTES)

    def add(self, turn: int | None, role: str, text: str) -> None:
        pickle.dump((role, text), self.turns)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        speaker = role[:1]
        self.illegal += self.before is not None and self.before + speaker not in ("su", "ua", "au")
        self.before = speaker
        code, end = speaker if speaker in ("s", "u", "a") else "o", text.rstrip(SPACES)[-1:]
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not end:
            self.blank, code = self.blank + 1, GONE
        elif key in self.seen:
            self.duplicate, code = self.duplicate + 1, GONE
        elif end not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self.seen.add(key)
        self.codes.append(code)

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers

    def edits(self) -> tuple[int, str]:
        return cheapest_edits("".join(self.codes))

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of each turn of the repaired conversation."""
        self.turns.seek(0)
        speaker = 0
        for edit in self.edits()[1]:
            role, text = (SPEAKERS[speaker], "") if edit == "I" else pickle.load(self.turns)
            if edit == "D":
                continue
            if edit == "R":
                role = SPEAKERS[speaker]
            speaker = 0 if edit == "K" and role[:1] == "s" else 1 - speaker
            yield edit, role, text


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                    current.turns.close()
                current = Conversation(conv_id)
            current.add(turn, role, text)
    if current is not None:
        yield current
        current.turns.close()


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one task, one after the other, as a stream."""
    configure_for_scale(turns.sparkSession, file_read=None)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _batches(rows: Iterator[tuple], schema: pa.Schema, weight=lambda row: 1, full: int = 1 << 12) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if size >= full:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken
    by ``turn``, nulls first, equal ones by role and text. A null role or text is an empty one, and turns
    without ``conv_id`` are one conversation. ``gaps`` counts missing turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` the turns whose first fault it is, and ``illegal`` the neighbours whose
    speakers can't follow each other. ``cost`` and ``audit`` are those of :func:`cheapest_edits`, and
    ``repaired_sha256`` is the digest of the repaired turns as lines of ``role:text``.

    Conversations are read as a stream, so a long one takes a few bytes of memory for each turn, and time
    that grows with its length times its edits.
    """
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in longs), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation in _each(batches):
            cost, audit = conversation.edits()
            digest, mark = hashlib.sha256(), b""
            for _, role, text in conversation.repaired():
                digest.update(mark + f"{role}:{text}".encode())
                mark = b"\n"
            yield (conversation.conv_id, conversation.gaps, conversation.blank, conversation.duplicate,
                   conversation.truncated, conversation.illegal, cost, audit, digest.hexdigest())

    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), schema),
                                       "conv_id long, " + ", ".join(f"{c} long" for c in longs) + ", audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` from 0, ``role``, ``text`` and the ``edit`` that made each.

    Input as for :func:`audit_conversations`. Conversations without a sound turn have no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation in _each(batches):
            for turn, (edit, role, text) in enumerate(conversation.repaired()):
                yield conversation.conv_id, turn, role, text, edit

    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), schema, lambda row: len(row[3]) + 64, 1 << 22),
                                       "conv_id long, turn long, role string, text string, edit string")
