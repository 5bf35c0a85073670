"""Repair the structure of conversations by their cheapest edits.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted, or inserted, and
the cheapest sequence of edits is found by dynamic programming.  Spark brings
each conversation to one task in the order of its turns, and the program runs
over the stream of turns from the last one to the first, carrying four costs
across Arrow batches.  What it decides at each turn fits into one byte, which
travels with the turn through Spark's sort, so that a conversation of any length
needs no memory of its own; a second pass from the first turn to the last reads
the bytes and applies the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What has come so far: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads if its role, given by its initial, may stand there.
FITTING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Where a turn leads whose role is chosen to fit.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The pairs of neighbouring roles, by their initials, that a sound conversation has.
NEIGHBOURS = {"su", "ua", "au"}

RECAST, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: Delete, insert, keep, and recast in another role.
EDITS = "DIKR"
#: What it costs to complete a conversation after its last turn, in every state.
AT_THE_END = (0, 2 * INSERT, INSERT, 0)
REPAIRED = "conv string, edit string, cost int, turn string, role string, text string, fault string, misplaced boolean"
REPORT = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache(maxsize=1 << 16)
def step_back(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """From the costs of repairing what follows a turn, in every state, those with the turn itself.

    The costs are relative to the least of them.  The second value holds the
    number of the edit in ``EDITS`` to start with in each state, two bits each;
    of equal costs it is the first edit.
    """
    best = []
    for state in range(4):
        choices = [(DELETE + costs[state], "D")]
        if fault not in (BLANK, DUPLICATE):
            more = LEFT_TRUNCATED if fault == TRUNCATED else 0
            if (state, initial) in FITTING:
                choices.append((more + costs[FITTING[state, initial]], "K"))
            choices.append((more + RECAST + costs[NEXT[state]], "R"))
        best.append(min(choices))
    inserted = [(INSERT + best[NEXT[state]][0], "I") for state in (USER, ASSISTANT)]
    best[USER], best[ASSISTANT] = min(best[USER], inserted[0]), min(best[ASSISTANT], inserted[1])
    for state in (START, SYSTEM):
        best[state] = min(best[state], (INSERT + best[USER][0], "I"))
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best))


def plan_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each turn, from the last to the first, what to do with it in every state."""
    conv, costs, place = object(), AT_THE_END, 0
    for rows in batches:
        choices, places = [], []
        for key, role, fault in zip(rows["conv"], rows["role"], rows["fault"]):
            if key != conv:
                conv, costs, place = key, AT_THE_END, 0
            initial = (role or "")[:1]
            costs, choice = step_back(costs, initial if initial in ("s", "u", "a") else "", fault)
            place += 1
            choices.append(choice)
            places.append(place)
        yield rows.assign(choices=choices, place=places)


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation, from its first turn to its last."""
    columns = [column.split()[0] for column in REPAIRED.split(", ")]
    conv, state, before = object(), START, None

    def inserted(state: int) -> tuple:
        return conv, "I", INSERT, None, ROLES[state], "", None, False

    def completed(state: int) -> Iterator[tuple]:
        while state not in (START, ASSISTANT):
            state = NEXT[state]
            yield inserted(state)

    for rows in batches:
        found = []
        for key, turn, role, text, fault, choices in rows[["conv", "turn", "role", "text", "fault", "choices"]].itertuples(index=False):
            if key != conv:
                found += completed(state)
                conv, state, before = key, START, None
            while (edit := EDITS[choices >> 2 * state & 3]) == "I":
                state = NEXT[state]
                found.append(inserted(state))
            initial = (role or " ")[:1]
            misplaced = before is not None and before + initial not in NEIGHBOURS
            before, cost = initial, DELETE
            if edit != "D":
                cost = (edit == "R") * RECAST + (fault == TRUNCATED) * LEFT_TRUNCATED
                state = NEXT[state] if edit == "R" else FITTING[state, initial]
                role = ROLES[state] if edit == "R" else role
            found.append((conv, edit, cost, turn, role, text, fault, misplaced))
        yield pd.DataFrame(found, columns=columns)
    yield pd.DataFrame(completed(state), columns=columns)


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, one row each.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    ``edit`` is K (kept), R (``role`` was changed to user or assistant), D
    (deleted) or I (inserted, with an empty text and no ``turn``); the rows but
    those with D are the repaired conversation.  The edits have the least sum of
    ``cost``, and of several such sequences the first in alphabetical order.
    ``fault`` is the first of: ``blank`` (no text), ``duplicate`` (role and text
    occurred earlier in the conversation) and ``truncated`` (the text does not end
    in ``.``, ``!`` or ``?``).  Blank and duplicate turns are always deleted.
    ``misplaced`` marks turns whose role can't follow that of the turn before.

    Turns are in the order of ``turn``, then role and text, NULLs first.  A NULL
    text is blank; a NULL, empty or unknown role is never kept; roles count by
    their first letter.  Rows without ``conv_id`` form one conversation, and an
    empty table gives an empty result.  The rows of a conversation stand together
    and in order in one partition.  One task reads a conversation as a stream, so
    its length costs time and disk but no memory.
    """
    keys = dict(conversations.dtypes)
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    rows = conversations.select(F.col("conv_id").cast("string").alias("conv"), "turn", "role", "text").repartition("conv")
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    fault = (
        F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    backwards = [F.desc_nulls_last(c) for c in ("conv", "turn", "role", "text", "copy")]
    rows = rows.withColumn("copy", copy).withColumn("fault", fault).sortWithinPartitions(*backwards)
    # As text, keys and turns reach pandas exactly, NULLs and large numbers included.
    rows = rows.select("conv", F.col("turn").cast("string").alias("turn"), "role", "text", "fault")
    planned = rows.mapInPandas(plan_edits, "conv string, turn string, role string, text string, fault string, choices int, place long")
    edits = planned.sortWithinPartitions("conv", F.desc("place")).mapInPandas(apply_edits, REPAIRED)
    kept = [F.col("conv").cast(keys["conv_id"]).alias("conv_id"), "edit", "cost", F.col("turn").cast(keys["turn"]).alias("turn")]
    return edits.select(*kept, "role", "text", "fault", "misplaced")


class Report:
    """What ``repair`` did to one conversation, gathered edit by edit."""

    def __init__(self, conv: str | None):
        self.conv = conv
        self.first = self.last = None
        self.turns = self.misplaced = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.separator = b""

    def add(self, edit: str, cost: int, turn: str | None, role: str, text: str, fault: str | None, misplaced: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = self.first or turn, turn
            self.turns += 1
        if fault is not None:
            self.faults[fault] += 1
        self.misplaced += misplaced
        self.cost += cost
        self.audit += edit.encode()
        if edit != "D":
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.misplaced, self.cost, self.audit.decode(), self.digest.hexdigest()


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returned, read from its rows as they stand.

    ``gaps`` counts the numbers missing between the least and the largest turn,
    ``illegal`` the misplaced turns; ``blank``, ``duplicate`` and ``truncated`` count
    faults.  ``audit`` lists the edits, and ``repaired_sha256`` is the digest of the
    repaired turns as ``role:text``, one a line.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in REPORT.split(", ")]
        current = None
        for rows in batches:
            done = []
            for key, *edit in rows.itertuples(index=False):
                if current is None or key != current.conv:
                    done += [current.row()] if current else []
                    current = Report(key)
                current.add(*edit)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    conv_id = F.col("conv_id").cast("string").alias("conv")
    rows = repaired.select(conv_id, "edit", "cost", F.col("turn").cast("string").alias("turn"), "role", "text", "fault", "misplaced")
    found = rows.mapInPandas(summarise, REPORT)
    return found.select(F.col("conv").cast(dict(repaired.dtypes)["conv_id"]).alias("conv_id"), *found.columns[1:])
