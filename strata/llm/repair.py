"""Least-cost repair of conversations whose turns are faulty or out of order.

A conversation may open with a system turn, and then user and assistant turns alternate, each
exchange complete. Damaged ones are parsed by generalised LR parsing over this grammar of roles: a
graph-structured stack holds every way to read the turns so far, where a turn may be kept, get
another role or be deleted, and missing turns may be inserted. Of stacks with the same top only the
one with the least (cost, audit) goes on, so a turn costs the same however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.rows import stored

#: Costs of the edits, and of a turn that stays although its text breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: The grammar's LR table. Conversation: nothing, exchanges, or s exchanges; exchanges: exchanges
#: exchange, or exchange; exchange: u a. Symbols are the initials of system, user and assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 4, (1, "u"): 4, (2, "u"): 4, (5, "u"): 4, (4, "a"): 7}
REDUCE = {3: ("exchanges", 1), 6: ("exchanges", 2), 7: ("exchange", 2)}
GOTO = {
    (0, "exchange"): 3, (1, "exchange"): 3, (2, "exchange"): 6, (5, "exchange"): 6,
    (0, "exchanges"): 2, (1, "exchanges"): 5,
}
COMPLETE = {0, 2, 5}

#: A reading that costs this much more than the cheapest can't win: the cheapest can get to the same
#: state by two inserted turns and one deleted.
HOPELESS = 2 * INSERT + DELETE

#: White space at the end of texts, and marks that end a sentence.
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, turn long, role string, text string, edit string"


def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack ``(state, stack below)`` after a turn of ``role`` and all reductions; None if it doesn't fit."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        symbol, size = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


#: Readings of the turns so far, in the order of their audits: how much each costs above the
#: cheapest, and its stack.
Readings = tuple[tuple[int, tuple], ...]
START: Readings = ((0, (0, None)),)


def _with_inserts(readings: Readings) -> dict[int, tuple[int, int, str, tuple]]:
    """``(cost, reading, edits, stack)`` for each stack top that inserted turns reach."""
    tops = {stack[0]: (cost, i, "", stack) for i, (cost, stack) in enumerate(readings)}
    waiting = list(tops.values())
    while waiting:
        cost, i, edits, stack = waiting.pop()
        for role in "ua":
            after = shifted(stack, role)
            if after and (new := (cost + INSERT, i, edits + "I", after)) < tops.get(after[0], (float("inf"),)):
                tops[after[0]] = new
                waiting.append(new)
    return tops


def read_turn(readings: Readings, role: str, fault: str) -> tuple[int, tuple[tuple[int, str], ...], Readings]:
    """Reads a turn with this initial and fault: what the cheapest reading's cost rises by, then for
    each new reading the one that it continues and its edits, and the new readings.

    No audit begins with another of the same number of turns, so the order of two readings' audits
    stays whatever follows, and places in that order stand for the audits themselves.
    """
    best: dict[int, tuple[int, int, str, tuple]] = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for cost, i, edits, stack in _with_inserts(readings).values():
        options = [(cost + DELETE, i, edits + "D", stack)]
        if fault not in ("blank", "duplicate"):
            options.append((cost + extra, i, edits + "K", shifted(stack, role)))
            options += [(cost + extra + REROLE, i, edits + "R", shifted(stack, r)) for r in "ua"]
        for option in options:
            if option[3] and option < best.get(option[3][0], (float("inf"),)):
                best[option[3][0]] = option
    least = min(best.values())[0]
    kept = sorted((i, edits, cost - least, stack) for cost, i, edits, stack in best.values() if cost - least <= HOPELESS)
    return least, tuple((i, edits) for i, edits, _, _ in kept), tuple((cost, stack) for _, _, cost, stack in kept)


class Parse:
    """One conversation, turn by turn: the cheapest edits, and counts of faults.

    ``read`` is ``read_turn``, which a task keeps the results of: few different calls occur.
    """

    #: Characters of an audit that are copied with each turn, at most.
    TAIL = 4096

    def __init__(self, read: Callable = read_turn):
        self.read, self.readings, self.cost = read, START, 0
        self.audits: list[tuple] = [(None, "")]
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, fault: str) -> None:
        risen, continued, self.readings = self.read(self.readings, role, fault)
        self.cost += risen
        audits = []
        for i, edits in continued:
            older, tail = self.audits[i]
            audits.append((older, tail + edits) if len(tail) < self.TAIL else ((older, tail), edits))
        self.audits = audits
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role not in ("su", "ua", "au")
        self.before = role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    def result(self) -> tuple:
        """The values of ``REPAIRS`` after the id."""
        cost, i, edits, _ = min(x for state, x in _with_inserts(self.readings).items() if state in COMPLETE)
        parts, node = [edits], self.audits[i]
        while node:
            parts.append(node[1])
            node = node[0]
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost + cost, "".join(reversed(parts))


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    arrays = [pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, names)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in names])


def _turns(turns: DataFrame) -> DataFrame:
    empty = F.lit("")
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )


def _fault() -> Column:
    """A turn's first fault; ``nth`` numbers the turns of a conversation with its role and text."""
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    return (
        F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(*SENTENCE_ENDS), "truncated").otherwise("")
    )


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation with its faults and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    follow each other by ``turn``, nulls first, then by role and text. A null role or text is empty,
    and null ids are one conversation. ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``gaps`` numbers missing between the first and last ``turn``, and ``illegal``
    neighbours whose roles may not follow each other. ``audit`` has a letter for each edit in order:
    K for a turn kept, R for one with a new role, D for one deleted, I for one inserted; of equally
    cheap edits the first in ASCII order. The ids in the one column of ``conversations`` have a row even
    without turns.

    A conversation streams through one task in order, which holds nothing of it but its audit.
    """
    rows = _turns(turns).withColumn("present", F.lit(True))
    if conversations is not None:
        ids = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("present", F.lit(False)), allowMissingColumns=True)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # Copies are numbered where their conversation lies, so texts are shuffled once.
    ordered = rows.repartition("conv_id").withColumn("nth", F.row_number().over(alike)).sortWithinPartitions("conv_id", "turn", "role", "text", "nth")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lru_cache(maxsize=1 << 16)(read_turn)
        current, state, out = None, None, []
        for batch in batches:
            for conv_id, turn, role, fault, present in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (conv_id,):
                    if current:
                        out.append(current + state.result())
                    current, state = (conv_id,), Parse(read)
                if present:
                    state.add(turn, role, fault)
            yield _rows(REPAIRS, out)
            out = []
        if current:
            yield _rows(REPAIRS, [current + state.result()])

    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), _fault().alias("fault"), "present").mapInArrow(parse, REPAIRS)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits in ``repairs``, which ``find_repairs`` gave.

    ``place`` counts a conversation's turns from 0 and ``edit`` says what was done; inserted turns
    have an empty text and no ``turn``. Rows lie in order, each conversation in one partition.
    """
    rows = _turns(turns).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, place, wanted = None, "", 0, 0, "user"

        def made(letter: str, turn: int | None, role: str, text: str) -> tuple:
            nonlocal place, wanted
            role = role if letter == "K" else wanted
            wanted = "assistant" if role[:1] == "u" else "user"
            place += 1
            return conv_id, place - 1, turn, role, text, letter

        def inserted() -> Iterator[tuple]:
            nonlocal at
            while audit[at : at + 1] == "I":
                at += 1
                yield made("I", None, "", "")

        for batch in batches:
            out = []
            for row_id, turn, role, text, plan in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "audit"))):
                if plan is not None:
                    out += inserted()
                    conv_id, audit, at, place, wanted = row_id, plan, 0, 0, "user"
                    continue
                out += inserted()
                at += 1
                if audit[at - 1] != "D":
                    out.append(made(audit[at - 1], turn, role, text))
            yield _rows(REPAIRED, out)
        yield _rows(REPAIRED, list(inserted()))

    return ordered.mapInArrow(edit, REPAIRED)


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from rows in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, schema = None, None, "conv_id long, digest string"
        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if current:
                        out.append((*current, state.hexdigest()))
                    current, state = (conv_id,), hashlib.sha256()
                state.update(("\n" if place else "").encode() + f"{role}:{text}".encode())
            yield _rows(schema, out)
        if current:
            yield _rows(schema, [(*current, state.hexdigest())])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, digest string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repairs of all ``conversations`` with a digest of each repaired text; one without turns has that of an empty text."""
    repairs = stored(find_repairs(turns, conversations), "repairs")
    digests = _digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "of")
    digest = F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(*repairs.columns, digest)
