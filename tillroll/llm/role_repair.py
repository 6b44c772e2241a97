"""Repairs the order of speakers in conversations with the fewest and cheapest edits.

A conversation should be empty, or hold an optional system message and then pairs
of a user's and an assistant's message.  A generalised LR parser reads the
messages with all possible edits at once: its stacks share their lower parts,
and of two ways to the same stack only the cheaper one goes on.

Long conversations are read in stretches of messages, each from every stack that
may stand before it, so that no task reads a whole one message by message.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.turns import numbered_turns
from tillroll.session import fresh_dir

INSERT, REROLE, DELETE, KEEP_TRUNCATED = 3, 3, 4, 3
STRETCH = 2_000
ROLES = {"s": "system", "u": "user", "a": "assistant"}
WHITE = r"\x20\x09-\x0D"

# Automaton of the grammar "talk: s u a | u a | talk u a".  A stack is a pair of
# its top state and the stack below; a finished talk takes its symbols off.
SHIFT = {(0, "s"): 1, (1, "u"): 2, (2, "a"): 3, (0, "u"): 4, (4, "a"): 5, (6, "u"): 7, (7, "a"): 8}
FINISHED = {3: 3, 5: 2, 8: 3}
TALK = 6
BOTTOM = (0, None)
ACCEPTED = (0, TALK)


@cache
def push(stack: tuple, role: str) -> tuple | None:
    """The stack after a message by ``role`` (an initial), or None if nobody may speak so here."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in FINISHED:
        for _ in range(FINISHED[state]):
            stack = stack[1]
        stack = (TALK, stack)
    return stack


def _all_stacks() -> dict[int, tuple]:
    """Every stack that can occur, by its top state, which tells them apart in this grammar."""
    found, waiting = {0: BOTTOM}, [BOTTOM]
    while waiting:
        stack = waiting.pop()
        for new in filter(None, (push(stack, role) for role in ROLES)):
            if new[0] not in found:
                found[new[0]] = new
                waiting.append(new)
    return found


STACKS = _all_stacks()


def merge(tops: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    """Add a way to ``stack`` unless an equal stack was reached at a smaller (cost, audit).

    Ways of equal cost never begin with one another, as every further letter
    but K costs something and all have read the same messages.  So what is smaller now stays smaller.
    """
    if stack is None or (stack in tops and tops[stack] <= (cost, audit)):
        return False
    tops[stack] = (cost, audit)
    return True


def insert(tops: dict) -> dict:
    """Add what inserted messages lead to, before the next message or the end."""
    waiting = list(tops)
    while waiting:
        stack = waiting.pop()
        cost, audit = tops[stack]
        waiting += [new for role in "ua" if merge(tops, new := push(stack, role), cost + INSERT, audit + "I")]
    return tops


def read(tops: dict, role: str, fault: str | None) -> dict:
    """The stacks after one message, kept, given another role, or deleted."""
    after: dict = {}
    for stack, (cost, audit) in insert(tops).items():
        merge(after, stack, cost + DELETE, audit + "D")
        if fault not in ("blank", "duplicate"):
            cost += KEEP_TRUNCATED if fault == "truncated" else 0
            merge(after, push(stack, role), cost, audit + "K")
            for new in "ua":
                merge(after, push(stack, new), cost + REROLE, audit + "R")
    return after


def checked_turns(messages: DataFrame) -> DataFrame:
    """The numbered messages with their first ``fault``: blank, duplicate, truncated or null.

    Blank: nothing but white space.  Duplicate: role and text occurred earlier
    in the conversation.  Truncated: the last other character is no ``.``, ``!`` or ``?``.
    The result is stored, as every step of a repair reads it.
    """
    turns = numbered_turns(messages)
    said = ("conv_id", "role", F.sha2("text", 256).alias("_said"))
    first = turns.select("place", *said).groupBy("conv_id", "role", "_said").agg(F.min("place").alias("place"))
    first = first.select("conv_id", "place", F.lit(True).alias("_first"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated")
    )
    path = fresh_dir(turns.sparkSession, "checked-turns")
    turns.join(first, ["conv_id", "place"], "left").withColumn("fault", fault).drop("_first").write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``checked_turns``: ``illegal``, ``cost`` and ``audit`` of its cheapest repair.

    ``audit`` has one letter per edit in order: Keep, Rerole, Delete, Insert; of
    equally cheap repairs the one whose letters come first.  ``illegal``
    counts neighbours that may not follow each other.
    """
    stretch = F.floor((F.col("place") - 1) / STRETCH).alias("stretch")
    light = turns.select("conv_id", stretch, "place", F.substring("role", 1, 1).alias("role"), "fault")
    parts = (
        light.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place")
        .mapInArrow(_read_stretches, _PARTS)
    )
    whole = parts.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "before")
    return whole.mapInArrow(_join_stretches, _REPAIRS)


_PARTS = (
    "conv_id long, stretch long, before long, after long, cost long, audit string, first string, last string, illegal long"
)
_REPAIRS = "conv_id long, illegal long, cost long, audit string"
_STEPS = "conv_id long, step long, place long, new_role string"


def _groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Sorted rows by their first columns; a group may go on in the next batch."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield key, rows


def _in_batches(rows: Iterable[tuple], columns: str, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    named = [column.split(" ") for column in columns.split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in named])
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _read_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts():
        for (conv_id, stretch), rows in _groups(batches, 2):
            roles = [role for _, role, _ in rows]
            ends = (roles[0], roles[-1], sum(not _legal(*pair) for pair in zip(roles, roles[1:])))
            for before, stack in STACKS.items() if stretch else [(0, BOTTOM)]:
                tops = {stack: (0, "")}
                for _, role, fault in rows:
                    tops = read(tops, role, fault)
                for after, (cost, audit) in tops.items():
                    yield conv_id, stretch, before, after[0], cost, audit, *ends

    return _in_batches(parts(), _PARTS)


def _join_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repairs():
        now, tops, illegal, last = None, {}, 0, None
        for (conv_id, _), parts in _groups(batches, 2):
            if conv_id != now:
                if tops:
                    yield now, illegal, *_cheapest(tops)
                now, tops, illegal, last = conv_id, {BOTTOM: (0, "")}, 0, None
            longer: dict = {}
            for before, after, cost, audit, first, end, inner in parts:
                if STACKS[before] in tops:
                    so_far, edits = tops[STACKS[before]]
                    merge(longer, STACKS[after], so_far + cost, edits + audit)
            illegal += inner + (last is not None and not _legal(last, first))
            tops, last = longer, end
        if tops:
            yield now, illegal, *_cheapest(tops)

    return _in_batches(repairs(), _REPAIRS)


def _cheapest(tops: dict) -> tuple[int, str]:
    return min(way for stack, way in insert(tops).items() if stack[0] in ACCEPTED)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``step`` (order), ``role`` and ``text`` of every message after the repairs.

    An inserted message has an empty text.
    """

    def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def remaining():
            for batch in batches:
                for conv_id, audit in zip(*(c.to_pylist() for c in batch.columns)):
                    # Speakers alternate, so a role follows from the number of messages that remain.
                    left, place = len(audit) - audit.count("D"), 0
                    for step, edit in enumerate(audit):
                        place += edit != "I"
                        if edit != "D":
                            role = None if edit == "K" else ROLES["ua"[left % 2]]
                            yield conv_id, step, None if edit == "I" else place, role
                            left -= 1

        return _in_batches(remaining(), _STEPS)

    steps = repairs.select("conv_id", "audit").mapInArrow(edits, _STEPS)
    inserted = steps.where("place is null").select("conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = steps.where("place is not null").join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    return kept.select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text").union(inserted)
