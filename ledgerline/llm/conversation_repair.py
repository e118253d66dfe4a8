"""Repair of conversations whose turns don't follow one another as they should.

A conversation is an optional system turn and then user and assistant turns by
turns: ``(s?(ua)+)?`` in role initials.  A generalised LR parser reads its rows and,
besides keeping each as it is, may delete it, give it another role, or insert a
turn before it.  Every choice leaves a stack of the parser; as finished exchanges are
reduced at once, stacks are told apart by their top alone, and of those with equal
tops only the cheapest is kept.  The stacks share the edits they agree on, which are
final and carried out at once, so that a conversation of any length is repaired in
one pass that holds only its latest rows (and a digest of each row, to tell repeated
ones).
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The top of the parser's stack after a turn of each role.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "exchange"}, "exchange": {"u": "user"}}
COMPLETE = ("start", "exchange")
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
#: Costs of the edits; a truncated row that stays costs more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Edits that the stacks may hold before those they agree on are carried out.
HOLD = 64
LAST_CHARACTER = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")

Stacks = dict[str, tuple[int, str]]


def _keep(stacks: Stacks, top: str, stack: tuple[int, str]) -> bool:
    """Keep the cheaper of two stacks with the same top; of equal costs, the edits that sort first."""
    better = top not in stacks or stack < stacks[top]
    if better:
        stacks[top] = stack
    return better


def _insert(stacks: Stacks) -> Stacks:
    """Stacks that inserted turns lead to; none is worth more than one round through the tops."""
    out, new = dict(stacks), list(stacks)
    while new:
        top = new.pop()
        cost, audit = out[top]
        new += [to for role, to in NEXT[top].items() if role in ROLES and _keep(out, to, (cost + INSERT, audit + "I"))]
    return out


def _read(stacks: Stacks, role: str, fault: str) -> Stacks:
    """The stacks after one more row."""
    out: Stacks = {}
    for top, (cost, audit) in _insert(stacks).items():
        _keep(out, top, (cost + DELETE, audit + "D"))
        if fault in ("", "truncated"):
            cost += TRUNCATED * (fault == "truncated")
            if role in NEXT[top]:
                _keep(out, NEXT[top][role], (cost, audit + "K"))
            for other in ROLES.keys() & NEXT[top].keys():
                _keep(out, NEXT[top][other], (cost + REROLE, audit + "R"))
    return out


class Conversation:
    """One conversation while its rows come in."""

    def __init__(self, conv_id: int):
        self.conv_id, self.stacks, self.waiting = conv_id, {"start": (0, "")}, []
        self.seen: set[bytes] = set()
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
        self.turns: list[int] = []  # least, greatest, number of different ones
        self.before, self.top, self.place = "", "start", 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, turn: int | None, role: str, text: str) -> list[tuple]:
        """Take the next row; returns the repaired rows that are final."""
        if turn is not None:
            least, greatest, n = self.turns or (turn, None, 0)
            self.turns = [least, turn, n + (turn != greatest)]
        last, row = LAST_CHARACTER.search(text), hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=12).digest()
        fault = "blank" if not last else "duplicate" if row in self.seen else "" if last[0] in ".!?" else "truncated"
        self.seen.add(row)
        if fault:
            self.counts[fault] += 1
        if self.waiting or self.place or self.audit:
            self.counts["illegal"] += self.before + role[:1] not in LEGAL
        self.before = role[:1]
        self.waiting.append((role, text))
        self.stacks = _read(self.stacks, role[:1], fault)
        return self._settle() if max(len(a) for _, a in self.stacks.values()) > HOLD else []

    def _settle(self) -> list[tuple]:
        """Carry out the edits that all stacks agree on."""
        n = len(os.path.commonprefix([a for _, a in self.stacks.values()]))
        edits = next(iter(self.stacks.values()))[1][:n]
        self.stacks = {top: (cost, a[n:]) for top, (cost, a) in self.stacks.items()}
        return self._carry_out(edits)

    def _carry_out(self, edits: str) -> list[tuple]:
        out, used = [], 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting[used]
            used += edit != "I"
            if edit != "D":
                if edit != "K":
                    role = next(ROLES[r] for r in NEXT[self.top] if r in ROLES)
                self.top = NEXT[self.top][role[:1]]
                self.digest.update(f"{chr(10) * (self.place > 0)}{role}:{text}".encode())
                self.place += 1
                out.append((self.conv_id, self.place, role, text, edit))
        del self.waiting[:used]
        self.audit.append(edits)
        return out

    def end(self) -> tuple[list[tuple], dict]:
        """The last repaired rows, and what was found and done."""
        stacks = _insert(self.stacks)
        cost, edits = min(stacks[top] for top in COMPLETE if top in stacks)
        rows = self._carry_out(edits)
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return rows, {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.audit),
                      "repaired_sha256": self.digest.hexdigest()}


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, place long, role string, text string, edit string"


def _repair(batches: Iterator[pa.RecordBatch], reports: bool) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose rows come in order, one conversation after the other."""
    schema = pa.schema([(x.split()[0], pa.int64() if x.split()[1] == "long" else pa.string())
                        for x in (REPORT if reports else TURNS).split(", ")])
    out: list = []
    now: Conversation | None = None

    def close() -> None:
        if now:
            rows, report = now.end()
            out.extend([report] if reports else rows)

    def batch_of(rows: list) -> pa.RecordBatch:
        if reports:
            return pa.RecordBatch.from_pylist(rows, schema)
        return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema)

    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if now is None or now.conv_id != conv_id:
                close()
                now = Conversation(conv_id)
            rows = now.add(turn, role, text)
            if not reports:
                out.extend(rows)
        if out:
            yield batch_of(out)
            out.clear()
    close()
    if out:
        yield batch_of(out)


def _in_order(turns: DataFrame) -> DataFrame:
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast(T.LongType()), F.col("turn").cast(T.LongType()), text["role"], text["text"])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_reports(turns: DataFrame) -> DataFrame:
    """What each conversation lacks and how it is repaired: one row per conv_id.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are read by turn, null
    first, then by role and text; nulls there are empty, and rows without a conv_id are
    left out.  ``gaps`` counts turn numbers that are missing.  Each row counts under its
    first fault: ``blank``, ``duplicate`` (role and text came before), or ``truncated`` (its
    last character ends no sentence).  ``illegal`` counts neighbours whose roles don't follow
    one another.  ``audit`` has the initials of the edits (keep, rerole, delete, insert) of
    the cheapest repair, and ``repaired_sha256`` digests its ``role:text`` lines.
    """
    return _in_order(turns).mapInArrow(partial(_repair, reports=True), REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``place`` (from 1), ``role``, ``text`` and the ``edit`` that gave each turn."""
    return _in_order(turns).mapInArrow(partial(_repair, reports=False), TURNS)
