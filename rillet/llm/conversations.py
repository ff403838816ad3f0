"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or it has at most one system turn and then user and assistant
turns in pairs.  Turns are kept, given another role, or deleted, and empty turns may be
inserted; the cheapest edits are found by dynamic programming over four states, and of equally
cheap ones those whose initials come first in ASCII order.

The least cost of the rest of a conversation is worked out from its end.  Of these cost vectors
only about the square root of their number is stored, at checkpoints; the walk from the
beginning computes the vectors of one block at a time again and picks the edits that keep to the
least cost.  A conversation of any length is spread over many tasks: its turns are sorted
across partitions, and what one part hands to the next is four costs and one state.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import saved

# Before any turn, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that has to come next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Where a turn that keeps its role leads, by its initial.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
DELETE, INSERT, RENAME, CUT_OFF = 3, 2, 2, 1
FAR = 1 << 40
_SPACES = " \t\n\x0b\f\r"

Costs = tuple[int, int, int, int]
#: A turn's initial and its first fault: "" (none), "blank", "duplicate" or "truncated".
Turn = tuple[str, str]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


END: Costs = _with_inserts([0, FAR, FAR, 0])


@lru_cache(maxsize=100_000)
def _before(turn: Turn, after: Costs) -> Costs:
    """Least costs from each state, given those after the turn."""
    initial, fault = turn
    costs = [DELETE + cost for cost in after]
    if fault not in ("blank", "duplicate"):
        more = CUT_OFF if fault == "truncated" else 0
        costs = [min(cost, RENAME + more + after[NEXT[state]]) for state, cost in enumerate(costs)]
        for state, then in KEPT.get(initial, {}).items():
            costs[state] = min(costs[state], more + after[then])
    return _with_inserts(costs)


def before(turn: Turn, after: Costs) -> Costs:
    """:func:`_before` for costs of any size; only their differences decide, and those are few."""
    least = min(after)
    return tuple(min(FAR, least + cost) for cost in _before(turn, tuple(min(FAR, cost - least) for cost in after)))


@lru_cache(maxsize=100_000)
def _edit(turn: Turn | None, after: Costs, state: int) -> tuple[str, int]:
    """Initials of the edits up to and including the turn's, and the state they lead to.

    The letters are tried in ASCII order: D(elete), I(nsert), K(eep), R(ename).  Without a turn
    these are the inserts at the end.
    """
    costs, edits = after if turn is None else _before(turn, after), ""
    while True:
        left = costs[state]
        if turn is None and not left:
            return edits, state
        if turn is not None and DELETE + after[state] == left:
            return edits + "D", state
        if INSERT + costs[NEXT[state]] == left:
            edits, state = edits + "I", NEXT[state]
            continue
        more = CUT_OFF if turn[1] == "truncated" else 0
        kept = KEPT.get(turn[0], {}).get(state)
        if kept is not None and more + after[kept] == left:
            return edits + "K", kept
        return edits + "R", NEXT[state]


def backward(turns: list[Turn], end: Costs) -> Costs:
    """Least costs at the beginning of some turns, given those at their end."""
    for turn in reversed(turns):
        end = before(turn, end)
    return end


def walk(turns: list[Turn], end: Costs, state: int) -> Iterator[tuple[str, int]]:
    """The edits of each turn and the state after it, starting in ``state``."""
    step = math.isqrt(len(turns)) + 1
    checkpoints = [end]
    for low in range((len(turns) - 1) // step * step, 0, -step):
        checkpoints.append(backward(turns[low:low + step], checkpoints[-1]))
    for low in range(0, len(turns), step):
        block, costs = turns[low:low + step], [checkpoints.pop()]
        for turn in reversed(block[1:]):
            costs.append(before(turn, costs[-1]))
        for turn, after in zip(block, reversed(costs)):
            least = min(after)
            edits, state = _edit(turn, tuple(min(FAR, cost - least) for cost in after), state)
            yield edits, state


def rebuilt(edits: str, state: int, role: str, text: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that the edits of one row leave, starting in ``state``."""
    for edit in edits:
        if edit == "K":
            yield role, text
            state = KEPT[role[0]][state]
        elif edit != "D":
            state = NEXT[state]
            yield ROLE[state], text if edit == "R" else ""


def cost(edits: str, fault: str) -> int:
    """What the edits of one row cost."""
    cut_off = CUT_OFF if fault == "truncated" and ("K" in edits or "R" in edits) else 0
    return DELETE * edits.count("D") + INSERT * edits.count("I") + RENAME * edits.count("R") + cut_off


def _turns(table: pa.Table) -> list[Turn]:
    """The turns of some rows; further copies of a row are duplicates."""
    known: dict[Turn, Turn] = {}
    out: list[Turn] = []
    for initial, fault, copies in zip(*(table[name].to_pylist() for name in ("initial", "fault", "copies"))):
        out.append(known.setdefault((initial, fault), (initial, fault)))
        if copies > 1:
            out += [(initial, fault if fault == "blank" else "duplicate")] * (copies - 1)
    return out


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool, bool]]:
    """The rows of each conversation of a sorted partition, and whether it is the first and the last there."""
    held: list[pa.RecordBatch] = []
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        changes = np.flatnonzero(pc.not_equal(ids.slice(1), ids.slice(0, len(ids) - 1))) + 1
        fresh = bool(held) and held[0].column("conv_id")[0] != ids[0]
        for low, high in pairwise([0, *changes.tolist(), len(ids)]):
            if low or fresh:
                yield pa.Table.from_batches(held), first, False
                held, first, fresh = [], False, False
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held), first, True


def _filled(turns: DataFrame) -> DataFrame:
    """Rows with a conv_id; a null role or text becomes one space.  Adds ``digest``, which stands for both."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit(" ")) for c in ("role", "text"))
    # The length keeps roles and texts apart.
    both = F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    return (turns.where(turns["conv_id"].isNotNull())
            .select("conv_id", turns["turn"].cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                    F.unhex(F.sha2(both, 256)).alias("digest")))


def faults(turns: DataFrame) -> DataFrame:
    """One row for all equal rows (conv_id, turn, role, text), with their first fault and number of copies.

    A turn is blank without a character other than ASCII white space, duplicate if an earlier
    turn has its role and text, and truncated if its last such character is none of ``.!?``.
    Returns conv_id, turn, digest (of role and text), initial (of the role), fault and copies.
    """
    trimmed = F.rtrim("text", F.lit(_SPACES))
    fault = (F.when(trimmed == "", "blank").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
             .otherwise(""))
    key = ["conv_id", "turn", "digest", "initial", "fault"]
    rows = (_filled(turns).withColumns({"initial": F.substring("role", 1, 1), "fault": fault})
            .groupBy(*key).agg(F.count(F.lit(1)).alias("copies")))
    earliest = rows.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("earliest"))
    repeated = (F.col("fault") != "blank") & (F.struct("turn") > F.col("earliest"))
    return (rows.join(earliest, ["conv_id", "digest"])
            .withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))).select(*key, "copies"))


def edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound.

    ``turns`` has columns conv_id, turn, role and text; other columns are left out, and so are
    rows without a conv_id.  Turns are taken in ascending order, null first, those of one number
    by their role's initial.  Returns the rows of :func:`faults` with three more columns: place, which
    rises through a conversation; edits, the initials of Delete, Insert, Keep and Rename up to
    and including the row's own (in the last row also those after it); and state, the one before
    these edits, which :func:`rebuilt` needs.
    """
    found = faults(turns)
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("initial"), F.col("digest")]
    rows = saved(found.repartitionByRange(partitions, *order).sortWithinPartitions(*order))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    after, entry, last_part = _handed_on(rows, id_type)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for table, _, _ in _conversations(batches):
            key = table["conv_id"][0].as_py(), part
            state = entry.get(key, START)
            steps, letters, states = walk(_turns(table), after.get(key, END), state), [], []
            for copies in table["copies"].to_pylist():
                states.append(state)
                own = [next(steps) for _ in range(copies)]
                letters.append("".join(edit for edit, _ in own))
                state = own[-1][1]
            if last_part.get(key[0], part) == part:
                letters[-1] += _edit(None, END, state)[0]
            place = np.arange(at, at + len(letters)) + (part << 40)
            at += len(letters)
            yield from (table.append_column("place", pa.array(place)).append_column("edits", pa.array(letters))
                        .append_column("state", pa.array(states, pa.int32())).combine_chunks().to_batches())

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(repair, f"{schema}, place long, edits string, state int")


def _handed_on(rows: DataFrame, id_type: str) -> tuple[dict, dict, dict]:
    """For conversations that several partitions share: the costs at each part's end, the state at its beginning.

    Both are by (conv_id, partition); the third result has the last partition of each such
    conversation.  A partition shares at most its first and last conversation with others, so the
    driver gets two small rows a partition, however many turns there are.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, last in _conversations(batches):
            if first or last:
                # Costs from each state at the beginning to each state at the end.
                costs = [backward(_turns(table), tuple(0 if s == t else FAR for s in range(4))) for t in range(4)]
                yield _note(table, "costs", [c for end in costs for c in end])

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for table, first, last in _conversations(batches):
            end = after.get((table["conv_id"][0].as_py(), part)) if first or last else None
            if end:
                turns = _turns(table)
                yield _note(table, "exits", [[state for _, state in walk(turns, end, start)][-1] for start in range(4)])

    parts: dict = {}
    for row in rows.mapInArrow(ends, f"conv_id {id_type}, part int, costs array<long>").collect():
        parts.setdefault(row.conv_id, {})[row.part] = row.costs
    parts = {conv: found for conv, found in parts.items() if len(found) > 1}
    after, entry = {}, {}
    for conv, found in parts.items():
        end = END
        for part in sorted(found, reverse=True):
            after[conv, part] = end
            end = tuple(min(FAR, *(found[part][4 * t + s] + end[t] for t in range(4))) for s in range(4))
    if after:
        left = {(row.conv_id, row.part): row.exits
                for row in rows.mapInArrow(exits, f"conv_id {id_type}, part int, exits array<long>").collect()}
        for conv, found in parts.items():
            state = START
            for part in sorted(found):
                entry[conv, part] = state
                state = left[conv, part][state]
    return after, entry, {conv: max(found) for conv, found in parts.items()}


def _note(table: pa.Table, name: str, numbers: list[int]) -> pa.RecordBatch:
    """A row (conv_id, part, numbers) about the rows of one conversation in this partition."""
    return pa.record_batch([table["conv_id"].slice(0, 1).combine_chunks(), pa.array([TaskContext.get().partitionId()], pa.int32()),
                            pa.array([numbers], pa.list_(pa.int64()))], ["conv_id", "part", name])


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the edits that repair it, and a digest of the result.

    Takes rows as :func:`edits` does.  Returns for each conversation conv_id; gaps, the turn
    numbers missing between the least and the greatest; blank, duplicate and truncated, the
    turns with each first fault; illegal, the neighbours whose roles may not follow each other;
    cost and audit, the cost and initials of its edits; and repaired_sha256, the SHA-256 of
    the repaired turns as ``role:text`` lines.  A conversation's lines pass one task in order, as
    the digest asks, but are never held together.
    """
    found = edits(turns)
    texts = _filled(turns).dropDuplicates(["conv_id", "turn", "digest"]).select(
        *[F.col(c).alias(f"_{c}") for c in ("conv_id", "turn", "digest")], "role", "text")
    rows = found.join(texts, (F.col("conv_id") == F.col("_conv_id")) & (F.col("digest") == F.col("_digest"))
                      & F.col("turn").eqNullSafe(F.col("_turn")))
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.select("conv_id", "place", "turn", "initial", "fault", "copies", "edits", "state", "role", "text")
               .repartition(partitions, "conv_id").sortWithinPartitions("conv_id", "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, now = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != conv:
                    if now is not None:
                        done.append((conv, *now.result()))
                    conv, now = row["conv_id"], _Report()
                now.add(**row)
            if done:
                yield _rows(done, batch.schema.field("conv_id").type)
        if now is not None:
            yield _rows([(conv, *now.result())], batch.schema.field("conv_id").type)

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def _rows(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conv_id", *(column.split(" ")[0] for column in REPORT.split(", "))]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*done), types)], names)


class _Report:
    """Running counts and digest of one conversation."""

    def __init__(self) -> None:
        self.numbers, self.least, self.last_turn = 0, None, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.initial = 0, 0, None
        self.audit: list[str] = []
        self.digest, self.any = hashlib.sha256(), False

    def add(self, turn: int | None, initial: str, fault: str, copies: int, edits: str, state: int, role: str, text: str,
            **_: object) -> None:
        if turn is not None and turn != self.last_turn:
            self.numbers += 1
            self.least = turn if self.least is None else self.least
            self.last_turn = turn
        if fault:
            self.counts[fault] += 1
        self.counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        # Equal roles never follow each other.
        self.illegal += copies - 1 + (self.initial is not None and self.initial + initial not in ("su", "ua", "au"))
        self.initial = initial
        self.cost += cost(edits, fault)
        self.audit.append(edits)
        for turn_role, turn_text in rebuilt(edits, state, role, text):
            self.digest.update(f"{chr(10) if self.any else ''}{turn_role}:{turn_text}".encode())
            self.any = True

    def result(self) -> tuple:
        gaps = self.last_turn - self.least + 1 - self.numbers if self.numbers else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
