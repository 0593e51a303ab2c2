"""Repair the structure of conversations with the fewest changes.

A repaired conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  Its rows are kept, given another role or
deleted, and empty turns are inserted; blank and repeated rows must go.  The
cheapest edits win, equal ones by the first differing letter of their names.

The search is a Viterbi pass over the rows with one survivor for each role that
the repaired text may end with.  The survivors' edits form a tree that is cut
where nobody needs it any more, and as soon as all survivors share an edit it
is given out.  So memory holds only the part that is still open, however long a
conversation is.

Survivors with equal cost differ in a letter of their open parts, as equal
letters mean equal edits.  Their order by those letters is kept from row to
row, which compares whole open parts without reading them again.  An insertion
is tried only right before a kept row or at the end: later insertions come first
among equal costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

SPACE = r"\x20\x09-\x0D"

#: What the repaired turns end with: nothing yet, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)

#: Costs by the first letter of Keep, Rerole, Delete and Insert.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
NAMES = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}

#: No continuation of one survivor costs more than this above the best one of any other.
NEVER_MADE_UP = 5

ROWS_TOGETHER = 5_000

_KINDS = {"place": pa.int64(), "edit": pa.string(), "times": pa.int64(), "cost": pa.int64(), "role": pa.string(),
          "text": pa.string(), "audit": pa.string(), "repaired_sha256": pa.string()}


def _with_key(rows: DataFrame, *names: str) -> T.StructType:
    """A schema of conv_id and the named columns."""
    return T.StructType(rows.select("conv_id").schema.fields + from_arrow_schema(
        pa.schema([(n, _KINDS[n]) for n in names])).fields)


def _batch(rows: list[tuple], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [key_type, *(_KINDS[n] for n in names[1:])]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def check_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault of each row: blank, duplicate, truncated or NULL.

    A row's first fault counts.  Blank has nothing but white space, duplicate
    repeats role and text of an earlier row, truncated does not end with a
    sentence mark.  NULL roles and texts count as one space.  Rows go by turn,
    NULL first, equal turns by role and text.  ``new_turn`` and ``breaks`` tell
    whether a row starts another turn number and whether its role can't follow
    the row before.  A conversation's rows meet in one task, which sorts them on
    disk if need be.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    initials = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    another = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    return rows.select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), another.alias("new_turn"),
        F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("breaks"))


@lru_cache(maxsize=None)
def moves(initial: str, must_go: bool, truncated: bool) -> tuple[tuple[int, int, int, str], ...]:
    """(from, to, cost, letters) of all edits of a row, with insertions right before it."""
    found = [(state, state, COSTS["D"], "D") for state in range(4)]
    if must_go:
        return tuple(found)
    if initial == "s":
        found.append((EMPTY, SYSTEM, COSTS["K"] + truncated, "K"))
    for role, before, letter in ((USER, (EMPTY, SYSTEM, ASSISTANT), "u"), (ASSISTANT, (USER,), "a")):
        edit = "K" if initial == letter else "R"
        for state in range(4):
            added = "" if state in before else "I"
            found.append((state, role, COSTS[edit] + truncated + COSTS["I"] * len(added), added + edit))
    return tuple(found)


@lru_cache(maxsize=100_000)
def advance(survivors: tuple[tuple[int, int], ...], kind: tuple[str, bool, bool]) -> tuple:
    """The survivors after a row, and for each the one that it continues and its letters.

    ``survivors`` are (state, cost above the cheapest) in the order of their letters.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for place, (state, cost) in enumerate(survivors):
        for start, end, more, letters in moves(*kind):
            if start == state and (end not in best or (cost + more, place, letters) < best[end]):
                best[end] = (cost + more, place, letters)
    least = min(cost for cost, _, _ in best.values())
    kept = sorted((place, letters, state, cost - least) for state, (cost, place, letters) in best.items()
                  if cost - least <= NEVER_MADE_UP)
    return tuple((state, cost) for _, _, state, cost in kept), tuple((place, letters) for place, letters, _, _ in kept)


class _Edit:
    """A node of the survivors' tree; ``after`` holds the edits that refer to it."""

    __slots__ = ("before", "after", "letters", "times", "row")

    def __init__(self, before: _Edit | None, letters: str, row: tuple | None):
        self.before, self.after, self.letters, self.times, self.row = before, [], letters, 1, row


class Repair:
    """The repair of one conversation; ``add`` and ``finish`` return edits that are settled.

    An edit is (letter, times, cost, role, text); deletions in a row are one.
    """

    def __init__(self):
        self.survivors = ((EMPTY, 0),)
        self.root = _Edit(None, "", None)
        self.leaves, self.state = [self.root], EMPTY

    def _give(self, edit: _Edit) -> Iterator[tuple]:
        for letter in edit.letters:
            if letter == "D":
                yield letter, edit.times, COSTS["D"] * edit.times, None, None
                continue
            role, text, truncated = edit.row or ("", "", False)
            if letter == "K" and role[:1] == "s":
                self.state = SYSTEM
            else:
                self.state = ASSISTANT if self.state == USER else USER
                if letter != "K":
                    role = "assistant" if self.state == ASSISTANT else "user"
            if letter == "I":
                yield letter, 1, COSTS["I"], role, ""
            else:
                yield letter, 1, COSTS[letter] + truncated, role, text

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        truncated = fault == "truncated"
        self.survivors, steps = advance(
            self.survivors, (role[:1], fault is not None and not truncated, truncated))
        before, self.leaves = self.leaves, []
        uses = [place for place, _ in steps]
        for place, letters in steps:
            leaf = before[place]
            if letters == "D" == leaf.letters and leaf is not self.root and uses.count(place) == 1:
                leaf.times += 1
            else:
                edit = _Edit(leaf, letters, None if letters == "D" else (role, text, truncated))
                leaf.after.append(edit)
                leaf = edit
            self.leaves.append(leaf)
        for place, leaf in enumerate(before):
            if place not in uses:
                while leaf is not self.root and not leaf.after:
                    leaf.before.after.remove(leaf)
                    leaf = leaf.before
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield from self._give(self.root)

    def finish(self) -> Iterator[tuple]:
        missing = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        _, place = min((cost + COSTS["I"] * len(missing[state]), place)
                       for place, (state, cost) in enumerate(self.survivors))
        path, leaf = [], self.leaves[place]
        while leaf is not self.root:
            path.append(leaf)
            leaf = leaf.before
        for edit in reversed(path):
            yield from self._give(edit)
        yield from self._give(_Edit(None, missing[self.survivors[place][0]], None))


def repair_turns(checked: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``check_turns``, in order by ``place``.

    conv_id, place, edit (keep, rerole, delete or insert), times, cost, role and
    text; those with a text, in order, are the repaired conversation.  Deletions
    in a row are one edit with their number in ``times``.  Each conversation's
    edits stay together in one partition, in order.
    """
    schema = _with_key(checked, "place", "edit", "times", "cost", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, place, out = None, None, 0, []

        def keep(edits: Iterator[tuple]) -> None:
            nonlocal place
            for letter, times, cost, role, text in edits:
                place += 1
                out.append((current, place, NAMES[letter], times, cost, role, text))

        for batch in batches:
            key_type = batch.column(0).type
            for key, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation is None or key != current:
                    if conversation:
                        keep(conversation.finish())
                    current, conversation, place = key, Repair(), 0
                keep(conversation.add(role, text, fault))
                if len(out) >= ROWS_TOGETHER:
                    yield _batch(out, key_type, schema.names)
                    out.clear()
        if conversation:
            keep(conversation.finish())
            yield _batch(out, key_type, schema.names)

    ordered = checked.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "fault").mapInArrow(repair, schema)


def _digests(edits: DataFrame) -> DataFrame:
    """conv_id, cost, audit, repaired_sha256 of edits that come straight from ``repair_turns``."""
    schema = _with_key(edits, "cost", "audit", "repaired_sha256")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit: list[str] = []
        for batch in batches:
            done, key_type = [], batch.column(0).type
            for key, edit, times, more, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit and key != current:
                    done.append((current, cost, "".join(audit), repaired.hexdigest()))
                    audit = []
                if not audit:
                    current, cost, repaired, line_end = key, 0, hashlib.sha256(), ""
                cost += more
                audit.append(edit[0].upper() * times)
                if text is not None:
                    repaired.update(f"{line_end}{role}:{text}".encode())
                    line_end = "\n"
            yield _batch(done, key_type, schema.names)
        if audit:
            yield _batch([(current, cost, "".join(audit), repaired.hexdigest())], key_type, schema.names)

    return edits.select("conv_id", "edit", "times", "cost", "role", "text").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conv_id of ``conversations``: faults of its rows in ``turns``, and digests of their repair.

    gaps are turn numbers missing between the first and the last; illegal are
    neighbours whose roles can't follow each other; audit has the first letters
    of all edits; repaired_sha256 is over the repaired ``role:text`` lines.  A
    conversation without rows has zeros and an empty repair.
    """
    checked = check_turns(turns)
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = checked.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("breaks").alias("illegal"))
    parts = conversations.select("conv_id").distinct().unionByName(counts, True).unionByName(
        _digests(repair_turns(checked)), True)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return parts.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in numbers],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
