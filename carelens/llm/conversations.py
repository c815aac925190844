"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty or runs ``(system) user assistant user assistant
...``, without blank or repeated turns. The cheapest edits that lead there are
found by dynamic programming over four states: nothing said yet, or the last
speaker. It works by the method of the Four Russians: cost vectors, less their
minimum, take few values, so the step from one vector to the next is tabulated
for every possible block of turns, and a conversation is worked through from its
end by one lookup per block. The blocks are then expanded in the opposite
direction, which allows to choose the least letter at each edit.

A conversation may be very long. Its turns are then sorted, compared and written
by several tasks; one task sees one letter per turn.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carelens.session import checkpointed

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
BLOCK = 4

# States: nothing said yet, or last speaker system, user, assistant.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {_EMPTY: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}  # who is missing next
_STATE = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_AT_END = (0, 6, 3, 0)  # inserts that are still needed after the last turn

# A turn is one letter. Its place tells the speaker (system, user, assistant, other) and
# the row its fault: none, cut off, blank, repeated.
FAULTS = ("suao", "SUAO", "1234", "5678")
_REMOVED = 8
# What matters for edits: a letter's kind, one of eight that may stay or one that may not.
_KIND = {letter: min(4 * row + at, _REMOVED) for row, letters in enumerate(FAULTS) for at, letter in enumerate(letters)}
_SPEAKER = str.maketrans("".join(FAULTS), "suao" * 4)

# Turns of one conversation that are handled together, as a power of two, and bytes that are hashed together.
PIECE_BITS, PIECE_BYTES = 13, 1 << 20
WHITE_SPACE = " \t\n\x0b\x0c\r"
ORDER = ["_key", "_turn", "_role", "_same"]


def _edits(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that uses up a turn, by letter."""
    yield "D", DELETE, state
    if kind != _REMOVED:
        extra, speaker = CUT_OFF * (kind // 4), "suao"[kind % 4]
        if speaker == _FOLLOWS[state] or (speaker == "s" and state == _EMPTY):
            yield "K", extra, _STATE[speaker]
        yield "R", REROLE + extra, _STATE[_FOLLOWS[state]]


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Cost to finish from each state before a turn, given the costs after it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(kind, state)) for state in range(4)]
    for _ in range(3):  # inserts lead on to other states
        costs = [min(c, INSERT + costs[_STATE[_FOLLOWS[state]]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _choice(after: tuple[int, ...], kind: int, state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits up to and including a turn, and the next state."""
    costs, letters = _before(after, kind), ""
    while True:
        fitting = [(letter, to) for letter, cost, to in _edits(kind, state) if cost + after[to] == costs[state]]
        inserted = _STATE[_FOLLOWS[state]]
        if INSERT + costs[inserted] == costs[state] and not (fitting and fitting[0][0] == "D"):
            letters, state = letters + "I", inserted
            continue
        return letters + fitting[0][0], fitting[0][1]


class Tables:
    """Steps between cost vectors, for one turn and for every block of turns."""

    def __init__(self) -> None:
        self.vectors, number, steps = [_AT_END], {_AT_END: 0}, []
        for vector in self.vectors:  # grows until no new vector turns up
            row = []
            for kind in range(_REMOVED + 1):
                costs = _before(vector, kind)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((number[costs], least))
            steps.append(row)
        self.turn, self.turn_cost = np.array(steps).transpose(2, 0, 1)
        self.block, self.block_cost = self.turn, self.turn_cost
        for _ in range(BLOCK - 1):  # one more turn in front of what is tabulated
            cost = self.block_cost[:, None, :] + self.turn_cost[self.block].transpose(0, 2, 1)
            self.block = self.turn[self.block].transpose(0, 2, 1).reshape(len(steps), -1)
            self.block_cost = cost.reshape(len(steps), -1)
        self.choices = [[[_choice(v, kind, q) for q in range(4)] for kind in range(_REMOVED + 1)] for v in self.vectors]

    def repair(self, letters: str) -> tuple[int, list[str], list[str]]:
        """Cost of the cheapest edits, and for each turn its edits and who is missing before it.

        An insert stands with the turn it precedes; those at the end stand with the last turn.
        """
        kinds = np.array([_KIND[c] for c in letters], np.int64)
        head, blocks = kinds[: len(kinds) % BLOCK], kinds[len(kinds) % BLOCK :].reshape(-1, BLOCK)
        vector, cost, behind = 0, 0, []  # costs behind each block, from the last one on
        for block in (blocks @ (_REMOVED + 1) ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
            behind.append(vector)
            vector, cost = int(self.block[vector, block]), cost + int(self.block_cost[vector, block])
        behind.append(vector)
        for kind in head[::-1]:
            vector, cost = int(self.turn[vector, kind]), cost + int(self.turn_cost[vector, kind])
        cost += self.vectors[vector][_EMPTY]

        state, edits, missing = _EMPTY, [], []
        for block, vector in zip([head, *blocks], behind[::-1]):
            inside = []  # costs behind each of its turns
            for kind in block[::-1]:
                inside.append(vector)
                vector = int(self.turn[vector, kind])
            for kind, after in zip(block, inside[::-1]):
                missing.append(_FOLLOWS[state])
                letters, state = self.choices[after][kind][state]
                edits.append(letters)
        if edits:
            edits[-1] += "I" * (_AT_END[state] // INSERT)
        return cost, edits, missing


@cache
def tables() -> Tables:
    return Tables()


def _sortable(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns and what they are sorted by. Turns with equal role and text have an equal hash."""
    said = turns.select(
        F.col(key).alias("_key"), F.col(turn).alias("_turn"),
        F.coalesce(role, F.lit("")).alias("_role"), F.coalesce(text, F.lit("")).alias("_text"),
    )
    return said.withColumn("_same", F.xxhash64("_role", "_text"))


def _placed(turns: DataFrame) -> DataFrame:
    """One row per turn without its text; ``place`` grows with the order of turns."""
    speaker = F.instr(F.lit("sua"), F.substring("_role", 1, 1))
    speaker = F.when((F.col("_role") == "") | (speaker == 0), 4).otherwise(speaker)
    end = F.right(F.rtrim("_text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1)
    marks = turns.select(*ORDER, speaker.cast("byte").alias("speaker"), fault.cast("byte").alias("fault"))
    marks = marks.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    # Stored: a turn keeps its place whenever a task runs again.
    return checkpointed(marks.withColumn("place", F.monotonically_increasing_id()), "turns")


def _in_order(value: str, by: str) -> Column:
    """The ``value`` of all rows of a group in the order of ``by``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(by, value))), lambda row: row[value])


def _planned(placed: DataFrame) -> DataFrame:
    """The cheapest edits: a row for each piece of a conversation, its first one with the counts."""
    # Places are unique, so that a turn repeated very often weighs on no task.
    first = placed.groupBy("_key", "_same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != 2) & F.col("first").isNull(), 3).otherwise(F.col("fault"))
    letter = F.substring(F.lit("".join(FAULTS)), 4 * fault + F.col("speaker"), F.lit(1))
    pieces = placed.join(first, "place", "left").select("_key", "place", letter.alias("letter"))
    pieces = pieces.groupBy("_key", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.min("place").alias("place"), F.array_join(_in_order("letter", "place"), "").alias("letters")
    )
    whole = pieces.groupBy("_key").agg(_in_order("letters", "place").alias("letters"), F.array_sort(F.collect_list("place")).alias("places"))
    schema = StructType([placed.schema["_key"], *StructType.fromDDL(
        "place long, blank long, duplicate long, truncated long, illegal long, cost long,"
        " edits array<string>, missing array<string>, numbers array<long>"
    )])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, rows = {name: [] for name in schema.names[1:]}, []
            for row, (parts, places) in enumerate(zip(batch["letters"].to_pylist(), batch["places"].to_pylist())):
                letters = "".join(parts)
                cost, edits, missing = tables().repair(letters)
                numbers = np.cumsum([0] + [len(e) - e.count("D") for e in edits])
                speakers = letters.translate(_SPEAKER)
                counts = [sum(letters.count(c) for c in FAULTS[fault]) for fault in (2, 3, 1)]
                counts += [sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(speakers, speakers[1:]))), cost]
                first = 0
                for part, place in zip(parts, places):
                    here = slice(first, first + len(part))
                    values = [place, *(counts if first == 0 else [0] * 5), edits[here], missing[here], numbers[:-1][here].tolist()]
                    for name, value in zip(out, values):
                        out[name].append(value)
                    rows.append(row)
                    first += len(part)
            keys = batch["_key"].take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(v, kinds[name]) for name, v in out.items())], schema.names)

    kinds = {f.name: to_arrow_type(f.dataType) for f in schema}
    return checkpointed(whole.mapInArrow(run, schema), "edits")


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits. Equal turns are interchangeable; their edits come before their texts."""
    waiting: deque[tuple[str, str, int]] = deque()
    for batch in batches:
        rows, numbers, roles, texts = [], [], [], []
        columns = (batch[name].to_pylist() for name in ("edits", "missing", "number", "_role", "_text"))
        for row, (edits, missing, number, role, text) in enumerate(zip(*columns)):
            if edits is not None:
                waiting.append((edits, missing, number))
                continue
            edits, missing, number = waiting.popleft()
            for edit in edits:
                if edit != "D":
                    said = role if edit == "K" else "user" if missing == "u" else "assistant"
                    rows.append(row)
                    numbers.append(number)
                    roles.append(said)
                    texts.append("" if edit == "I" else text)
                    missing, number = "a" if said[0] == "u" else "u", number + 1
        yield pa.RecordBatch.from_arrays(
            [batch["_key"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
            ["_key", "number", "role", "text"],
        )


def repair_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find faults in every conversation and mend them with the cheapest edits.

    Turns go by their number, NULL first; those that share one go by role and then
    by a hash of role and text. A turn's first fault counts: blank, duplicate (role
    and text as in an earlier turn) or truncated (the text doesn't end a sentence).
    Edits are Keep, Rerole to user or assistant (3), Delete (4) and Insert (3); a
    truncated turn that stays costs 3 more, blank and duplicate ones can't stay.

    The first table has a row per conversation: the key; gaps, the numbers missing
    between its first and last; blank, duplicate, truncated; illegal, the pairs of
    neighbours whose roles can't follow each other; cost; audit, the initials of the
    edits, the least of those that cost the same. The second has the repaired
    turns: the key, number (from 0), role, text.

    NULL roles and texts are empty. A NULL key is a conversation of its own. Other
    columns are ignored, whatever their names. ``turns`` is read twice and must
    give the same rows each time.
    """
    said = _sortable(turns, key, turn, role, text)
    placed = _placed(said)
    planned = _planned(placed)

    numbered = placed.groupBy("_key", "_turn").agg(F.lit(1)).groupBy(F.col("_key").alias("_numbered")).agg(
        (F.max("_turn") - F.min("_turn") + 1 - F.count("_turn")).cast("long").alias("gaps")
    )
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    audit = F.array_join(F.flatten(_in_order("edits", "place")), "")
    report = planned.groupBy("_key").agg(*[F.sum(name).alias(name) for name in counts], audit.alias("audit"))
    report = report.join(numbered, F.col("_key").eqNullSafe(F.col("_numbered")))
    report = report.select(F.col("_key").alias(key), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *counts, "audit")

    edits = planned.select(F.col("place").alias("_first"), F.posexplode(F.arrays_zip("edits", "missing", "numbers")).alias("_at", "_edit"))
    edits = edits.select(
        (F.col("_first") + F.col("_at")).alias("place"), F.col("_edit.edits"), F.col("_edit.missing"), F.col("_edit.numbers").alias("number")
    )
    edits = placed.select(*ORDER, "place").join(edits, "place")
    both = said.unionByName(edits, allowMissingColumns=True)
    both = both.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER, F.asc_nulls_last("place"))
    schema = StructType([both.schema["_key"], *StructType.fromDDL("number long, role string, text string")])
    return report, both.mapInArrow(_rewritten, schema).withColumnRenamed("_key", key)


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's turns (number, role, text) as ``role:text`` lines.

    Neighbouring turns are joined before they are sent on, so the task that
    hashes a long conversation gets few rows, and reads them one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = batch[key].to_pylist(), batch["number"].to_pylist()
            lines = [f"{role}:{text}".encode() for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            starts, size = [], 0
            for row, line in enumerate(lines):
                follows = row and keys[row] == keys[row - 1] and numbers[row] == numbers[row - 1] + 1
                if not follows or size + len(line) > PIECE_BYTES:
                    starts, size = [*starts, row], 0
                size += len(line)
            pieces = [b"\n".join(lines[a:b]) for a, b in zip(starts, [*starts[1:], len(lines)])]
            at = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch[key].take(at), batch["number"].take(at), pa.array(pieces, pa.binary())], [key, "number", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hashed = None, None
        for batch in batches:
            done = []
            for at, piece in zip(batch[key], batch["piece"]):
                if hashed is None or at != last:
                    if hashed is not None:
                        done.append((last, hashed.hexdigest()))
                    last, hashed = at, hashlib.sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(piece.as_buffer())
            yield _digests(done)
        if hashed is not None:
            yield _digests([(last, hashed.hexdigest())])

    def _digests(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k.as_py() for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], [key, "sha256"])

    kind, field = to_arrow_type(turns.schema[key].dataType), turns.schema[key]
    pieces = turns.mapInArrow(join, StructType([field, *StructType.fromDDL("number long, piece binary")]))
    pieces = pieces.repartition(key).sortWithinPartitions(key, "number")
    return pieces.mapInArrow(digest, StructType([field, *StructType.fromDDL("sha256 string")]))
