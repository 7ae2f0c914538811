"""Repair of conversations whose messages are missing, doubled, cut short or out of turn.

A conversation is sound if user and assistant take turns, the user begins and
the assistant has the last word; one system message may come first.  Messages
can be kept, deleted, given the other role or inserted, at a price each.  The
cheapest repair is found by depth-first branch and bound: an explicit stack of
half-made repairs; a lower bound of what the messages to come must cost; the
best whole repair so far, which cuts off whatever cannot beat it; and for each
place in the conversation the best way known to get there, which cuts off worse
ones.  The search ends when nothing is left that could be better.

A long conversation is read as a stream and searched block by block.  Between
blocks only the last role matters, so the best repair for each is carried on.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE, RENAME, INSERT, TRUNCATED = 4, 3, 3, 3
BLOCK_MESSAGES = 48
_BLANK = " \t\n\x0b\f\r"

# What may follow the last message, by the initial of its role ("" at the start).
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}


def _least_cost(mark: str) -> int:
    """What a message costs at least, whatever stands around it."""
    if mark == "x":
        return DELETE
    rename = RENAME if mark in "oO" else 0
    return min(DELETE, rename + (TRUNCATED if mark.isupper() else 0))


@functools.lru_cache(maxsize=100_000)
def cheapest(marks: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair of a block, of equal ones the first in ASCII order.

    ``marks`` has a letter for each message: ``s``, ``u`` and ``a`` for its
    role, ``o`` for any other; a capital if its text is truncated; ``x`` if it
    must go.  ``start`` is the role before the block and ``end`` the one after it.
    """
    rest = [0] * (len(marks) + 1)
    for i in range(len(marks) - 1, -1, -1):
        rest[i] = rest[i + 1] + _least_cost(marks[i])
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, role, cost, audit = stack.pop()
        if best is not None and (cost + rest[at], audit) > (best[0], best[1][: len(audit)]):
            continue
        if (at, role) in reached and reached[at, role] <= (cost, audit):
            continue
        reached[at, role] = cost, audit
        if at == len(marks) and role == end:
            if best is None or (cost, audit) < best:
                best = cost, audit
            continue
        turn = _NEXT[role][-1]
        # The last one pushed is tried first: keeping, which leads to a good repair soon.
        stack.append((at, turn, cost + INSERT, audit + "I"))
        if at < len(marks):
            mark = marks[at].lower()
            flaw = TRUNCATED if marks[at].isupper() else 0
            stack.append((at + 1, role, cost + DELETE, audit + "D"))
            if mark != "x":
                stack.append((at + 1, turn, cost + RENAME + flaw, audit + "R"))
                if mark in _NEXT[role]:
                    stack.append((at + 1, mark, cost + flaw, audit + "K"))
    return best


def _lines(edits: str, start: str, messages: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each message that the edits of a block leave."""
    last, left = start, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        turn = _NEXT[last][-1]
        if edit != "K":
            role = _ROLES[turn]
        last = role[0]
        yield role, text


class _Repair:
    """The best repairs of one conversation so far, by the role that they end with."""

    def __init__(self, block: int) -> None:
        self.block = block
        self.best = {"": (0, "", hashlib.sha256())}
        self.messages: list[tuple[str, str]] = []
        self.marks = ""
        self.initials = ""
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if len(self.messages) == self.block:
            self.search(_NEXT)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.illegal += bool(self.initials) and self.initials + initial not in ("su", "ua", "au")
        self.initials = initial
        self.blank += fault == "b"
        self.duplicate += fault == "d"
        self.truncated += fault == "t"
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        self.marks += "x" if fault in ("b", "d") else initial.upper() if fault == "t" else initial
        self.messages.append((role, text))

    def search(self, ends) -> None:
        """Repairs the messages held, for each role that may come last."""
        found = {}
        for end in ends:
            for start, (cost, audit, _) in self.best.items():
                own = cheapest(self.marks, start, end)
                if own and (end not in found or (cost + own[0], audit + own[1]) < found[end][:2]):
                    found[end] = cost + own[0], audit + own[1], start, own[1]
        if len(ends) < len(_NEXT):
            winner = min(found, key=lambda end: found[end][:2])
            found = {winner: found[winner]}
        best = {}
        for end, (cost, audit, start, edits) in found.items():
            digest = self.best[start][2].copy()
            for i, (role, text) in enumerate(_lines(edits, start, self.messages)):
                digest.update(f"{chr(10) if start or i else ''}{role}:{text}".encode())
            best[end] = cost, audit, digest
        self.best, self.messages, self.marks = best, [], ""

    def result(self) -> tuple:
        self.search(("", "a"))
        ((cost, audit, digest),) = self.best.values()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest()


def _order() -> list:
    return [F.asc_nulls_first("turn"), "role", "text", "copy"]


def find_faults(messages: DataFrame) -> DataFrame:
    """``messages`` with ``fault``: ``b`` (blank), ``d`` (the same role and text came
    before), ``t`` (does not end a sentence) or an empty text.

    The rows of a conversation share a partition.  ``copy`` numbers equal messages.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    bare = F.rtrim("text", F.lit(_BLANK))
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role"))
    return (
        messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(same.orderBy(F.asc_nulls_first("turn"))))
        .withColumn(
            "fault",
            F.when(bare == "", "b").when(F.col("copy") > 1, "d").when(F.right(bare, F.lit(1)).isin(".", "!", "?"), "").otherwise("t"),
        )
    )


def repairs(messages: DataFrame, block: int = BLOCK_MESSAGES) -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, text), whose
    messages are taken by turn (nulls first), then by role and text.

    ``gaps`` counts the turns missing in between; ``blank``, ``duplicate`` and
    ``truncated`` the messages with that fault, the first of them if there are
    several; ``illegal`` the neighbours whose roles must not meet.  ``cost`` and
    ``audit`` state the cheapest repair, its edits as K (keep), R (other role), D
    (delete) and I (insert); ``repaired_sha256`` is the digest of its
    ``role:text`` lines.

    Null roles and texts are empty ones, a null conv_id is a conversation of its own.
    ``block`` messages are searched at once; the result does not depend on it.
    """
    found = find_faults(messages).sortWithinPartitions("conv_id", *_order())
    conversation = found.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, repair = None, None
        for batch in batches:
            done = []
            for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != now:
                    if repair is not None:
                        done.append((now, *repair.result()))
                    now, repair = conv_id, _Repair(block)
                repair.add(*message)
            if done:
                yield rows(done, batch.schema.field("conv_id").type)
        if repair is not None:
            yield rows([(now, *repair.result())], batch.schema.field("conv_id").type)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    counts = ", ".join(f"{name} bigint" for name in names[1:7])
    return found.select("conv_id", "turn", "role", "text", "fault").mapInArrow(
        run, f"conv_id {conversation}, {counts}, audit string, repaired_sha256 string"
    )


def repaired(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages that :func:`repairs` leaves: ``conv_id``, ``position`` (from 0),
    ``role``, ``text`` and the ``edit`` that made each."""
    by_conversation = Window.partitionBy("conv_id")
    numbered = find_faults(messages).select(
        "conv_id", F.row_number().over(by_conversation.orderBy(*_order())).alias("message"), "role", "text"
    )
    # Inserted messages have no number of their own.
    step = by_conversation.orderBy("step")
    edits = (
        plans.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit != ''")
        .withColumn("before", F.count_if(F.col("edit") != "I").over(step))
        .withColumn("message", F.when(F.col("edit") != "I", F.col("before")))
        .where("edit != 'D'")
    )
    same = edits["conv_id"].eqNullSafe(numbered["conv_id"]) & (edits["message"] == numbered["message"])
    joined = edits.join(numbered, same, "left").select(edits["conv_id"], "step", "edit", "role", "text")
    placed = joined.withColumn("position", F.row_number().over(step) - 1)
    system = F.max((F.col("position") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s")).over(by_conversation)
    turn = F.when((F.col("position") - system.cast("int")) % 2 == 0, "user").otherwise("assistant")
    return placed.select(
        "conv_id", "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(turn).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit",
    )
