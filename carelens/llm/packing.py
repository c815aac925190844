"""Harmonic packing of documents into training sequences.

A document that fits a sequence stays whole where it can. It belongs to the class of
the largest k for which k documents of its size fit, and each class fills its own
sequences with exactly k documents, so a place depends on nothing but the class's
count, and every worker packs alone. Lengths just above a class's bound leave much
room; that room goes to what has to be cut anyway, the ends of documents
longer than a sequence. If those are too few, a further document is put into the
gaps, whole if one is wide enough. At the end of a task, documents in unfinished
sequences are joined into the last ones.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carelens.llm.text import slices
from carelens.llm.tokens import WordEncoder


class Packer:
    """Sequences of one task. A part is (key, start, document's ids, ids)."""

    def __init__(self, capacity: int, first_sequence: int, padding: int):
        self.capacity, self.sequence, self.padding = capacity, first_sequence, padding
        self.waiting = defaultdict(list)
        self.gaps: list[tuple[int, list[tuple]]] = []  # room and parts of sequences to be filled up
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        """Place a document."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._close([(key, start, len(ids), ids[start : start + self.capacity])])
        if whole < len(ids):
            part = key, whole, len(ids), ids[whole:].copy()
            if whole or sum(room for room, _ in self.gaps) >= 2 * self.capacity:
                self._fill_gaps(part)
            else:
                self._file(part)

    def _file(self, part: tuple) -> None:
        """Put a part into the open sequence of its class."""
        fit = self.capacity // len(part[3])
        group = self.waiting[fit]
        group.append(part)
        if len(group) == fit:
            self.waiting[fit] = []
            self._keep_open(self.capacity - sum(len(p[3]) for p in group), group)

    def _keep_open(self, room: int, parts: list[tuple]) -> None:
        if room > self.padding:
            self.gaps.append((room, parts))
        else:
            self._close(parts)

    def _fill_gaps(self, part: tuple) -> None:
        """Put a part into the tightest gap that takes it whole, else cut it to fill the widest ones."""
        while self.gaps:
            key, start, total, ids = part
            wide = [n for n, (room, _) in enumerate(self.gaps) if room >= len(ids)]
            best = min(wide, key=lambda n: self.gaps[n][0]) if wide else max(range(len(self.gaps)), key=lambda n: self.gaps[n][0])
            room, parts = self.gaps.pop(best)
            self._keep_open(max(0, room - len(ids)), [*parts, (key, start, total, ids[:room])])
            if wide:
                return
            part = key, start + room, total, ids[room:]
        self._file(part)

    def _close(self, parts: list[tuple]) -> None:
        offset = 0
        for key, start, total, ids in parts:
            self.rows.append((key, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Join what waits in classes and gaps. The last ids fill sequences of falling powers of two."""
        groups = [group for _, group in sorted(self.waiting.items())] + [group for _, group in self.gaps]
        parts = [part for group in groups for part in group][::-1]
        left = sum(len(part[3]) for part in parts)
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            chosen = []
            while room:
                key, start, total, ids = parts.pop()
                chosen.append((key, start, total, ids[:room]))
                if len(ids) > room:
                    parts.append((key, start + room, total, ids[room:]))
                room -= len(chosen[-1][3])
            self._close(chosen)
            left -= size
        self.waiting.clear()
        self.gaps.clear()

    def taken(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, padding: int = 32, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack every document's ids, ``end_id`` included, into sequences of at most ``capacity``.

    One row per part: the key, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ids as little-endian
    unsigned 32-bit integers. Each id lies in exactly one part. A sequence lacks
    at most ``padding`` ids, but for the last few of a task, whose lengths are powers of two.
    Null and empty texts are a single ``end_id``; repeated rows are packed each.
    """
    schema = StructType([
        StructField(key, docs.schema[key].dataType),
        *StructType.fromDDL("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"),
    ])

    def run(batches):
        encoder = WordEncoder.of(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32, padding)

        def table(part_type):
            columns = list(zip(*packer.taken())) or [()] * 7
            kinds = [part_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], schema.names)

        kind = None
        for part in slices(batches, "_text"):
            kind = part["_key"].type
            ids, at = encoder.encode(part["_text"].to_pylist(), end_id)
            for name, first, end in zip(part["_key"].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                packer.add(name, ids[first:end])
            yield table(kind)
        packer.finish()
        if packer.rows:
            yield table(kind)

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)
