"""Conversation repair against a search through all edits; all turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from thermocline.llm import conversations

SCHEMA = "conv_id string, turn long, role string, text string, audit string"
TEXTS = ("Yes.", "No!", "Well", "And then?", " ", "", None)
ROLES = ("user", "assistant", "system", "tool", None)


def faults(turns: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns: list[tuple]) -> tuple:
    """Try every sequence of edits with up to two insertions before each turn and at the end."""
    best = None
    marks = faults(turns)
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(m in ("blank", "duplicate") and e != "D" for m, e in zip(marks, edits)):
            continue
        for inserted in itertools.product(range(3), repeat=len(turns) + 1):
            cost = 3 * sum(inserted) + sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (e != "D" and m == "truncated") for m, e in zip(marks, edits))
            audit = "".join("I" * n + e for n, e in zip(inserted, (*edits, "")))
            if best and (cost, audit) >= best[:2]:
                continue
            out, i = [], 0
            for e in audit:
                free = "assistant" if out and out[-1][0][:1] == "u" else "user"
                if e == "I":
                    out.append((free, ""))
                    continue
                if e != "D":
                    out.append((turns[i][1] if e == "K" else free, turns[i][2]))
                i += 1
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = (cost, audit, out)
    return best


def test_repairs_equal_an_exhaustive_search(spark):
    r = random.Random(3)
    talks = {f"c{k}": [(r.choice((None, 0, 1, 2, 3, 5)), r.choice(ROLES[:2] if k % 2 else ROLES), r.choice(TEXTS[:4] if k % 3 else TEXTS))
                       for _ in range(r.randrange(1, 5))] for k in range(60)}
    talks[None] = [(0, "user", "Yes."), (1, "assistant", "No!")]
    rows = [(c, *t, "clash") for c, turns in talks.items() for t in turns]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = conversations.repair(turns)
    got = {row.conv_id: row for row in repairs.collect()}
    repaired: dict = {c: [] for c in talks}
    for row in conversations.repaired_turns(turns, repairs).orderBy("position").collect():
        assert row.position == len(repaired[row.conv_id])
        repaired[row.conv_id].append((row.role, row.text))
    assert got.keys() == talks.keys()
    for conv, said in talks.items():
        said = sorted(((t, role or "", text or "") for t, role, text in said), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        cost, audit, out = cheapest(said)
        row, marks = got[conv], faults(said)
        assert (row.cost, row.audit) == (cost, audit), said
        assert repaired[conv] == out
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [marks.count(m) for m in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        numbers = {t[0] for t in said} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_and_empty_conversations(spark):
    n = 30_000
    turns = spark.range(n).selectExpr("'long' conv_id", "id turn", "'user' role", "concat('Line ', id, '.') text")
    row = conversations.repair(turns).first()
    assert row.audit == "KR" * (n // 2) and row.cost == 3 * n // 2 and row.illegal == n - 1
    assert conversations.repair(turns.filter("turn < 0")).count() == 0
