"""Repairing the turn structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in pairs. Iterative-deepening A* finds the cheapest edits that lead there:
a depth-first search tries edits in alphabetical order under a bound on the
cost, which rises until a path is accepted. That path is then the cheapest, and
the first of equally cheap ones in ASCII order.

Conversations are searched in blocks of turns, the last block first, each block
knowing what every state at its end still costs. So time grows with the length
of a conversation and a task holds one block of it, however long it is.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 64
ROWS_TOGETHER = 1000
WORD = "[^\\x20\\x09-\\x0D]"
UNFINISHED = "[^.!?\\x20\\x09-\\x0D][\\x20\\x09-\\x0D]*\\z"

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
UNFINISHED_COST = 3

# States: before the first turn, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state after the turn that an insertion or a new role supplies
ROLE = {USER: "user", ASSISTANT: "assistant"}
BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CLOSING = ("", "II", "I", "")  # the insertions that close a conversation from each state


class Turn(NamedTuple):
    initial: str  # of its role
    fault: str | None  # blank, duplicate, truncated or None


def state_after(state: int, edit: str, initial: str) -> int | None:
    """The state that an edit leads to, or None where the turn can't be kept."""
    if edit == DELETE:
        return state
    if edit != KEEP:
        return FOLLOWING[state]
    kept = BY_INITIAL.get(initial)
    return kept if kept == FOLLOWING[state] or (state, kept) == (START, SYSTEM) else None


class BlockSearch:
    """Searches one block of turns. ``after`` holds the cost from each state behind it to the end."""

    def __init__(self, turns: list[Turn], after: Iterable[int]):
        self.turns = turns
        # A lower bound of the cost from each turn and state to the end. It starts with what each turn costs in
        # any case; a failed search raises it, so no search under the same or a lower bound is repeated.
        self.needs = [list(after)]
        for turn in reversed(turns):
            forced = COST[DELETE] if turn.fault in ("blank", "duplicate") else UNFINISHED_COST if turn.fault else 0
            self.needs.append([forced + min(self.needs[-1])] * len(STATES))
        self.needs.reverse()

    def _edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Possible edits in ASCII order: letter, cost, next turn, next state."""
        turn = self.turns[at]
        yield DELETE, COST[DELETE], at + 1, state
        yield INSERT, COST[INSERT], at, FOLLOWING[state]
        if turn.fault not in ("blank", "duplicate"):
            more = UNFINISHED_COST if turn.fault else 0
            kept = state_after(state, KEEP, turn.initial)
            if kept is not None:
                yield KEEP, COST[KEEP] + more, at + 1, kept
            yield REROLE, COST[REROLE] + more, at + 1, FOLLOWING[state]

    def _reach_end(self, at: int, state: int, bound: int, path: list[str]) -> bool:
        """Append the first path within ``bound``, last edit first."""
        if at == len(self.turns):
            return self.needs[at][state] <= bound
        least = math.inf
        for edit, cost, following, then in self._edits(at, state):
            if cost + self.needs[following][then] <= bound and self._reach_end(following, then, bound - cost, path):
                path.append(edit)
                return True
            least = min(least, cost + self.needs[following][then])
        self.needs[at][state] = least
        return False

    def cheapest(self, state: int) -> tuple[int, list[str]]:
        """Cost to the end of the conversation from a state before the block, and the edits for each turn: insertions, then its own."""
        path: list[str] = []
        while not self._reach_end(0, state, bound := self.needs[0][state], path):
            pass
        edits = "".join(reversed(path))
        for own in (DELETE, KEEP, REROLE):
            edits = edits.replace(own, own + " ")
        return bound, edits.split()


TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
TURNS = "conv_id long, turn long, role string, text string, fault string"
PLANNED = f"{TURNS}, place long, choices string, opens boolean"
EDITS = "conv_id long, edit string, turn long, fault string, old_role string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    for batch in batches:
        for values in zip(*(column.to_pylist() for column in batch.columns)):
            yield SimpleNamespace(**dict(zip(batch.schema.names, values)))


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(field.split(" ") for field in schema.split(", ")))
    for part in itertools.batched(rows, ROWS_TOGETHER):
        yield pa.RecordBatch.from_arrays([pa.array(column, TYPES[kind]) for column, kind in zip(zip(*part), types)], names)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns in descending order to the edits for each, one choice for each state before its block."""
    def planned() -> Iterator[tuple]:
        for conv_id, conversation in itertools.groupby(_rows(batches), lambda row: row.conv_id):
            after, place = [COST[INSERT] * len(closing) for closing in CLOSING], 0
            blocks = itertools.batched(conversation, BLOCK_TURNS)
            block = next(blocks)
            while block:
                earlier, turns = next(blocks, None), [*reversed(block)]
                search = BlockSearch([Turn(row.role[:1], row.fault) for row in turns], after)
                found = [search.cheapest(state) for state in ((START,) if earlier is None else STATES)]
                after, place = [cost for cost, _ in found], place - len(turns)
                for i, (row, *choices) in enumerate(zip(turns, *(edits for _, edits in found))):
                    yield conv_id, row.turn, row.role, row.text, row.fault, place + i, " ".join(choices), i == 0
                block = earlier

    return _batches(planned(), PLANNED)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the planned edits in order, from the start of each conversation."""
    def edits() -> Iterator[tuple]:
        for conv_id, conversation in itertools.groupby(_rows(batches), lambda row: row.conv_id):
            state = before_block = START
            for row in conversation:
                if row.opens:
                    before_block = state
                for edit in row.choices.split(" ")[before_block]:
                    state = state_after(state, edit, row.role[:1])
                    if edit == INSERT:
                        yield conv_id, edit, None, None, None, ROLE[state], ""
                    else:
                        yield conv_id, edit, row.turn, row.fault, row.role, ROLE[state] if edit == REROLE else row.role, row.text
            for edit in CLOSING[state]:
                state = FOLLOWING[state]
                yield conv_id, edit, None, None, None, ROLE[state], ""

    return _batches(edits(), EDITS)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits that repair each of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    ``edit`` is K for a turn kept, R for one given another role, D for one taken
    out and I for one put in (``turn``, ``fault`` and ``old_role`` are null).
    ``fault`` is the first that a turn has: blank, duplicate (role and text stood
    earlier in the conversation) or truncated (does not end a sentence). Blank and
    duplicate turns are always taken out.

    Turns are taken in order of ``turn`` (nulls first), ``role`` and ``text``; a
    null role or text counts as one space, and a null ``conv_id`` is a
    conversation like any other. Other columns are ignored. The rows of a
    conversation follow each other in one partition, in order.
    """
    turns = conversations.select(*(F.col(c).cast("long") for c in ("conv_id", "turn")),
                                 *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turns = turns.repartition("conv_id").withColumn("_again", F.row_number().over(alike) > 1)
    turns = turns.withColumn("fault", F.when(~F.col("text").rlike(WORD), "blank").when(F.col("_again"), "duplicate").when(
        F.col("text").rlike(UNFINISHED), "truncated"))
    latest_first = turns.sortWithinPartitions("conv_id", *(F.desc(c) for c in ("turn", "role", "text", "_again"))).drop("_again")
    return latest_first.mapInArrow(_plan, PLANNED).sortWithinPartitions("conv_id", "place").mapInArrow(_apply, EDITS)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``, read as it streams by.

    ``gaps``: numbers missing between the least and the greatest ``turn``;
    ``blank``, ``duplicate``, ``truncated``: turns with that fault; ``illegal``:
    neighbouring turns whose roles can't follow each other; ``cost`` and ``audit``,
    the letters of all edits; ``repaired_sha256``, a digest of the repaired
    conversation, a line ``role:text`` for each turn.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, conversation in itertools.groupby(_rows(batches), lambda row: row.conv_id):
                faults, digest, audit, initial, number, line_break = Counter(), hashlib.sha256(), [], None, None, ""
                gaps = illegal = cost = 0
                for row in conversation:
                    audit.append(row.edit)
                    cost += COST[row.edit]
                    if row.edit != INSERT:
                        faults[row.fault] += 1
                        cost += UNFINISHED_COST * (row.fault == "truncated" and row.edit != DELETE)
                        illegal += initial is not None and initial + row.old_role[:1] not in ("su", "ua", "au")
                        initial = row.old_role[:1]
                        if row.turn is not None:
                            gaps += max(0, row.turn - number - 1) if number is not None else 0
                            number = row.turn
                    if row.edit != DELETE:
                        digest.update(f"{line_break}{row.role}:{row.text}".encode())
                        line_break = "\n"
                yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit),
                       digest.hexdigest())

        return _batches(reports(), REPORT)

    return repaired.mapInArrow(report, REPORT)
