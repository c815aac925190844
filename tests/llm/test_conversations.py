"""Conversation repair against a search through all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from carelens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns: list[tuple[str, str]]):
    """Counts, cost, audit and repaired turns, by trying every edit at every turn."""
    marks, seen = [], set()
    for turn in turns:
        said = re.sub(r"[\x20\x09-\x0D]", "", turn[1])
        marks.append("blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(turn)

    @cache
    def finish(at: int, last: str, inserts: int):
        missing = NEXT[last]
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        if inserts < 3:
            ways.append((3, "I", ((missing, ""),), at, missing[0], inserts + 1))
        if at < len(turns):
            role, text = turns[at]
            extra = 3 * (marks[at] == "truncated")
            ways.append((4, "D", (), at + 1, last, 0))
            if marks[at] in ("", "truncated"):
                ways.append((3 + extra, "R", ((missing, text),), at + 1, missing[0], 0))
                if role[:1] == missing[0] or (role[:1] == "s" and last == ""):
                    ways.append((extra, "K", ((role, text),), at + 1, role[:1], 0))
        done = []
        for cost, letter, out, *rest in ways:
            further = finish(*rest) if rest else (0, "", ())
            done += [(cost + further[0], letter + further[1], out + further[2])] if further else []
        return min(done, default=None)

    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return *(marks.count(name) for name in ("blank", "duplicate", "truncated")), illegal, *finish(0, "", 0)


def made_up(seed: int, length: int) -> list[tuple[str, str]]:
    pick = random.Random(seed)
    return [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), pick.choice(["Yes.", "No!", "Hm", " \n", "", f"{n}? ", f"{n}"])) for n in range(length)]


def repaired(spark, rows, partitions=4):
    turns = spark.createDataFrame([(*row, "a", "b") for row in rows], SCHEMA).repartition(partitions)
    report, repaired = conversations.repair_conversations(turns)
    mended = {}
    for row in sorted(repaired.collect(), key=lambda r: r.number):
        mended.setdefault(row.conv_id, []).append((row.role, row.text))
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest() for k, turns in mended.items()}
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, tuple(mended.get(r.conv_id, ()))) for r in report.collect()}


def test_cheapest_edits_with_the_least_letters(spark):
    talks = {seed: made_up(seed, seed % 23 + 1) for seed in range(300)}
    rows = [(seed, n, *turn) for seed, turns in talks.items() for n, turn in enumerate(turns)]
    assert repaired(spark, rows) == {seed: (0, *cheapest(turns)) for seed, turns in talks.items()}


def test_one_long_conversation_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 3)
    monkeypatch.setattr(conversations, "PIECE_BYTES", 20)
    turns = made_up(5, 200)
    assert repaired(spark, [(1, n, *turn) for n, turn in enumerate(turns)], 8)[1] == (0, *cheapest(turns))


def test_gaps_nulls_repeated_rows_and_long_texts(spark):
    long = "word " * 200_000 + "."
    rows = [
        (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 9, "assistant", long), (1, None, "system", "Be kind."),
        (2, None, None, None), (None, 1, "user", "Hello?"), (3, -2, "user", "A."), (3, 2, "assistant", "B."),
    ]
    got = repaired(spark, rows)
    assert got[1] == (5, 0, 1, 0, 1, 4, "KKDK", (("system", "Be kind."), ("user", "Hi."), ("assistant", long)))
    assert got[2] == (0, 1, 0, 0, 0, 4, "D", ())
    assert got[None] == (0, 0, 0, 0, 0, 3, "KI", (("user", "Hello?"), ("assistant", "")))
    assert got[3] == (3, 0, 0, 0, 0, 0, "KK", (("user", "A."), ("assistant", "B.")))


def test_no_conversation(spark):
    assert repaired(spark, []) == {}


def test_blocks_agree_with_single_turns():
    tables = conversations.Tables()
    pick = random.Random(1)
    for _ in range(200):
        kinds = [pick.randrange(9) for _ in range(conversations.BLOCK)]
        start = pick.randrange(len(tables.vectors))
        vector, cost = start, 0
        for kind in kinds[::-1]:
            vector, cost = tables.turn[vector, kind], cost + tables.turn_cost[vector, kind]
        number = sum(kind * 9**at for at, kind in enumerate(kinds[::-1]))
        assert (tables.block[start, number], tables.block_cost[start, number]) == (vector, cost)
