"""Repairs conversations so that roles alternate and no turn is blank, repeated or cut off.

A repaired conversation is empty or has an optional system turn and then pairs of user
and assistant. Turns are kept, get another role, or are deleted, and empty ones are
inserted; each edit has a cost. Of the cheapest repairs the one is taken whose audit,
the initials of its edits in order, comes first.

Audits are built turn by turn for each state a conversation can be in. They are kept
as linked nodes, so states share what they have in common. Each node knows its
ancestors at distances of powers of two and a rolling hash of its whole audit. Two
audits of equal cost are compared by searching the longest common prefix with these;
the nodes before it are then compared themselves, in case hashes collide. A state that
can't be part of the cheapest repair any more is dropped. What the others share is final
and is written out, so a task holds only the last turns of a conversation, and a digest
of each earlier one to know repetitions.

Turns without a number come first; those with equal numbers are ordered by role and text.
Null roles and texts are taken as a single space, which is no valid role and a blank text.
Null conversation ids form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user's, after the assistant's. What may be added in each, and where it leads.
ADDED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
FINAL_STATES = (0, 3)
#: Whatever follows, no state needs more than this above another to go on.
LARGEST_DETOUR = 12
#: Turns held before a look at what is final.
HELD_TURNS = 256
ROWS_OUT = 1000

EDITS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("edit", T.StringType()),
        T.StructField("turn", T.LongType()),
        T.StructField("old_role", T.StringType()),
        T.StructField("fault", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("cost", T.LongType()),
    ]
)


class Audit:
    """The last edit of an audit, linked to the ones before it. ``turn`` is the edited turn's place, or None."""

    __slots__ = ("edit", "turn", "role", "size", "hash", "up")

    def __init__(self, before: Audit | None, edit: str = "", turn: int | None = None, role: str | None = None):
        self.edit, self.turn, self.role = edit, turn, role
        self.size = before.size + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(edit)) % ((1 << 61) - 1) if before else 1
        self.up: list[Audit] = []
        while before:
            self.up.append(before)
            step = len(self.up) - 1
            before = before.up[step] if step < len(before.up) else None

    def prefix(self, size: int) -> Audit:
        node, k = self, 0
        drop = self.size - size
        while drop:
            if drop & 1:
                node = node.up[k]
            drop >>= 1
            k += 1
        return node


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` precedes ``b`` in ASCII order."""
    size = min(a.size, b.size)
    x, y = a.prefix(size), b.prefix(size)
    if x.hash == y.hash:
        after = None
    else:
        for k in range(len(x.up) - 1, -1, -1):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
        after = (x.edit, y.edit)
        x, y = x.up[0], y.up[0]
    # Equal hashes may hide a difference: the last one found on the way to a common node is the first in order.
    while x is not y and x.size:
        if x.edit != y.edit:
            after = (x.edit, y.edit)
        x, y = x.up[0], y.up[0]
    return a.size < b.size if after is None else after[0] < after[1]


def _better(new: tuple[int, Audit], old: tuple[int, Audit] | None) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and comes_first(new[1], old[1]))


class Repair:
    """The repair of one conversation, fed with its turns in order."""

    def __init__(self) -> None:
        self.states: list[tuple[int, Audit] | None] = [(0, Audit(None)), None, None, None]
        self.turns: list[tuple] = []
        self.seen: set[bytes] = set()
        self.look_at = HELD_TURNS

    def _insert(self) -> None:
        for _ in range(2):
            for state, best in enumerate(list(self.states)):
                if best:
                    role, to = ADDED[state]
                    if self.states[to] is None or best[0] + INSERT <= self.states[to][0]:
                        made = (best[0] + INSERT, Audit(best[1], "I", None, role))
                        if _better(made, self.states[to]):
                            self.states[to] = made

    def fault(self, role: str, text: str) -> str | None:
        """The turn's first fault, and note it as seen."""
        words = text.rstrip(WHITE_SPACE)
        if not words:
            return "blank"
        key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if key in self.seen:
            return "duplicate"
        self.seen.add(key)
        return None if words[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        fault, at = self.fault(role, text), len(self.turns)
        self.turns.append((turn, role, fault, text))
        self._insert()
        made: list[tuple[int, Audit] | None] = [None] * 4
        for state, best in enumerate(self.states):
            if not best:
                continue
            choices = [(DELETE, "D", None, state)]
            if fault in (None, "truncated"):
                extra = TRUNCATED if fault else 0
                new_role, to = ADDED[state]
                choices.append((REROLE + extra, "R", new_role, to))
                if role[:1] == new_role[0]:
                    choices.append((extra, "K", role, to))
                elif role[:1] == "s" and state == 0:
                    choices.append((extra, "K", role, 1))
            for cost, edit, new_role, to in choices:
                if made[to] is None or best[0] + cost <= made[to][0]:
                    new = (best[0] + cost, Audit(best[1], edit, at, new_role))
                    if _better(new, made[to]):
                        made[to] = new
        least = min(best[0] for best in made if best)
        self.states = [best if best and best[0] <= least + LARGEST_DETOUR else None for best in made]

    def settled(self) -> Iterator[tuple]:
        """Edits that all states share, once enough turns are held; they are given out and forgotten."""
        if len(self.turns) < self.look_at:
            return
        live = [best[1] for best in self.states if best]
        size = min(node.size for node in live)
        shared = [node.prefix(size) for node in live]
        while any(node is not shared[0] for node in shared):
            shared = [node.up[0] for node in shared]
        root = shared[0]
        yield from self._edits(root)
        done = max((node.turn for node in self._path(root) if node.turn is not None), default=-1) + 1
        # The rest is linked anew, so that nothing holds on to what is done.
        again = {id(root): Audit(None)}
        states = []
        for best in self.states:
            if best:
                for node in self._path(best[1], root):
                    if id(node) not in again:
                        turn = None if node.turn is None else node.turn - done
                        again[id(node)] = Audit(again[id(node.up[0])], node.edit, turn, node.role)
                best = (best[0], again[id(best[1])])
            states.append(best)
        self.states, self.turns = states, self.turns[done:]
        self.look_at = max(HELD_TURNS, 2 * len(self.turns))

    def finish(self) -> Iterator[tuple]:
        self._insert()
        best = None
        for state in FINAL_STATES:
            if self.states[state] and _better(self.states[state], best):
                best = self.states[state]
        yield from self._edits(best[1])

    @staticmethod
    def _path(node: Audit, root: Audit | None = None) -> list[Audit]:
        path = []
        while node is not root and node.size:
            path.append(node)
            node = node.up[0]
        return path[::-1]

    def _edits(self, node: Audit) -> Iterator[tuple]:
        for step in self._path(node):
            if step.turn is None:
                yield "I", None, None, None, step.role, "", INSERT
                continue
            turn, role, fault, text = self.turns[step.turn]
            cost = {"K": 0, "R": REROLE, "D": DELETE}[step.edit] + (TRUNCATED if fault == "truncated" and step.edit != "D" else 0)
            yield step.edit, turn, role, fault, step.role, None if step.edit == "D" else text, cost


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.string() for f in EDITS.fields]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], EDITS.names)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, out = None, None, []
    for batch in batches:
        for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if repair is None or conv != current:
                if repair:
                    out += [(current, *edit) for edit in repair.finish()]
                current, repair = conv, Repair()
            repair.add(turn, role, text)
            out += [(current, *edit) for edit in repair.settled()]
            if len(out) >= ROWS_OUT:
                yield _batch(out)
                out = []
    if repair:
        out += [(current, *edit) for edit in repair.finish()]
    if out:
        yield _batch(out)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, from ``conv_id``, ``turn``, ``role`` and ``text``.

    One row for each turn and each insertion: ``edit`` (Keep, Rerole, Delete or
    Insert by its initial), the turn's old role and ``fault`` (blank, duplicate or
    truncated), the new ``role`` and ``text`` (null if deleted), and the edit's ``cost``.
    A conversation's edits lie in one partition, in order.
    """
    filled = [F.coalesce(turns[c], F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"), *filled)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(_repair, EDITS)
