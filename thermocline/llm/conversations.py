"""Repair the turns of conversations with the fewest edits, by generalised LR parsing.

A conversation is an optional system turn followed by pairs of a user's and an assistant's turn. The
parser reads a conversation's turns once. After its reductions, a stack is told by its top alone:
nothing yet, the system turn, a user turn that waits for its answer, or complete pairs. Each turn may
be kept, deleted or given another role, and empty turns may be inserted, so several stacks stay
possible at the same time; they share their past in a graph. Stacks with equal tops merge into
the one with the smallest (cost, audit), the audit being the initials of the edits so far.

Two different audits of the same turns that end with an edit of a turn differ before either ends, so
their order never changes later. The parser therefore keeps the tops' order instead of comparing
audits, and needs constant time for a turn and a few bytes for each turn read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.llm.texts import slices

BLANKS = " \t\n\x0b\x0c\r"
#: Tops of a stack: nothing yet, the system turn, a user turn without answer, complete pairs. Each is
#: named by the initial of the turn it was reached by.
START, SYSTEM, USER, PAIRS = TOPS = ("", "s", "u", "a")
#: For each top, the tops that a further turn can lead to.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (PAIRS,), PAIRS: (USER,)}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Everything that can happen from one turn to the next; a third insertion never pays.
SEGMENTS = [inserted + edit for inserted in ("", "I", "II") for edit in "DKR"]
LEGAL = ("su", "ua", "au")
FIELDS = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
          "audit": "string", "roles": "string", "repaired_sha256": "string"}


def added(top: str) -> str:
    """The top after a turn whose role is free to choose: a user's or an assistant's."""
    return NEXT[top][-1]


@lru_cache(None)
def moves(initial: str, must_go: bool, truncated: bool) -> list[tuple[str, list[tuple[str, int, str]]]]:
    """For each top, how a turn leads there: the top before it, the cost and the edits."""
    found: dict[tuple[str, str], tuple[int, str]] = {}
    for before in TOPS:
        for edits in SEGMENTS:
            top, cost = before, INSERT * edits.count("I") + (DELETE if edits[-1] == "D" else TRUNCATED * truncated)
            for _ in edits[:-1]:
                top = added(top)
            if edits[-1] != "D":
                if must_go or edits[-1] == "K" and initial not in NEXT[top]:
                    continue
                top, cost = (initial, cost) if edits[-1] == "K" else (added(top), cost + REROLE)
            found[top, before] = min(found.get((top, before), (cost, edits)), (cost, edits))
    return [(top, [(b, *way) for (t, b), way in found.items() if t == top]) for top in TOPS]


class Stacks:
    """The stacks that are possible after the turns read so far, with their shared past."""

    def __init__(self) -> None:
        self.tops = {START: (0, 0, hashlib.sha256())}  # cost, place in the order of audits, digest of the repaired text
        self.past = bytearray()

    def read(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Advance every stack by a turn and merge those with equal tops."""
        best = {}
        for top, ways in moves(role[:1], must_go, truncated):
            options = [(self.tops[b][0] + cost, self.tops[b][1], edits, b) for b, cost, edits in ways if b in self.tops]
            if options:
                best[top] = min(options)
        places = sorted(best, key=lambda t: best[t][1:3])
        line = f":{text}".encode()
        tops = {}
        for top in TOPS:
            if top not in best:
                self.past.append(255)
                continue
            cost, _, edits, before = best[top]
            self.past.append(TOPS.index(before) * len(SEGMENTS) + SEGMENTS.index(edits))
            digest = self.tops[before][2].copy()
            at = before
            for _ in edits[:-1]:
                digest.update(self._start(at, ROLES[added(at)]) + b":")
                at = added(at)
            if edits[-1] != "D":
                digest.update(self._start(at, role if edits[-1] == "K" else ROLES[top]))
                digest.update(line)
            tops[top] = (cost, places.index(top), digest)
        self.tops = tops

    @staticmethod
    def _start(top: str, role: str) -> bytes:
        return (role if top == START else "\n" + role).encode()

    def finish(self) -> tuple[int, str, str, str]:
        """Cost, audit, initials of the roles after each edit (``-``: deleted) and digest of the cheapest repair."""
        ends = []
        for top, (cost, place, digest) in self.tops.items():
            digest, at, n = digest.copy(), top, 0
            while at in (SYSTEM, USER):
                digest.update(self._start(at, ROLES[added(at)]) + b":")
                at, n = added(at), n + 1
            ends.append((cost + n * INSERT, place, n, top, digest))
        cost, _, n, top, digest = min(ends, key=lambda e: e[:2])
        steps, at = [("I" * n, top)], top
        for turn in range(len(self.past) // 4 - 1, -1, -1):
            before, edits = divmod(self.past[4 * turn + TOPS.index(at)], len(SEGMENTS))
            steps.append((SEGMENTS[edits], at))
            at = TOPS[before]
        audit, roles = [], []
        for edits, after in reversed(steps):
            for e in edits:
                if e != "D":
                    at = after if e == "K" else added(at)
                audit.append(e)
                roles.append("-" if e == "D" else at)
        return cost, "".join(audit), "".join(roles), digest.hexdigest()


class Conversation:
    """The counts and stacks of one conversation while its turns go by."""

    def __init__(self) -> None:
        self.stacks = Stacks()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.initial = None
        self.numbers = 0

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        self.stacks.read(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, *self.counts.values(), *self.stacks.finish())


def _faults(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns by conversation and number, each with its first fault; one exchange serves both sorts."""
    t = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                     F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).repartition("conv")
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(end == "", "blank").when(seen > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return t.withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text", F.col("fault") == "duplicate")


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    Returns the conversation's id, ``gaps`` (turn numbers missing between the first and the last),
    the number of turns whose first fault is ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no end mark), ``illegal`` (neighbouring turns whose roles can't follow each other),
    ``cost``, ``audit`` (K keep, R rerole, D delete, I insert, in order), ``roles`` (the role's initial
    after each edit) and ``repaired_sha256`` of the repaired ``role:text`` lines.

    Keeping is free, a new role or an inserted empty turn costs 3, deleting 4, and a truncated turn
    that stays 3. Blank turns and duplicates must go. Of equally cheap repairs the one with the
    smallest audit counts. Turns are read by number, null first; equal numbers by role and text. Null
    roles and texts count as empty, and a null id is a conversation of its own. An empty table gives
    an empty result.

    A digest of a conversation needs its turns one after the other, so each conversation is read by one
    task, but never held there: a long one needs four bytes a turn and the audit.
    """
    names = [conv_col, *FIELDS]
    kinds = {"long": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, now, id_type = None, None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *(kinds[k] for k in FIELDS.values())])], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for start, n in slices(batch.column(3)):
                done = []
                for conv, *turn in zip(*(c.to_pylist() for c in batch.slice(start, n).columns)):
                    if now is None or conv != key:
                        if now is not None:
                            done.append((key, *now.result()))
                        key, now = conv, Conversation()
                    now.read(*turn)
                if done:
                    yield rows(done)
        if now is not None:
            yield rows([(key, *now.result())])

    schema = T.StructType([T.StructField(conv_col, turns.schema[conv_col].dataType),
                           *(T.StructField(n, T.LongType() if k == "long" else T.StringType()) for n, k in FIELDS.items())])
    return _faults(turns, conv_col, turn_col, role_col, text_col).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns of the repaired conversations: id, ``position`` from 0, ``role`` and ``text``.

    ``repairs`` is the result of :func:`repair` for the same turns. Inserted turns have an empty text.
    """
    edits = repairs.select(F.col(conv_col).alias("conv"), F.posexplode(F.arrays_zip(
        F.split("audit", "").alias("edit"), F.split("roles", "").alias("role"))).alias("at", "e")).select("conv", "at", F.col("e.edit").alias("edit"), F.col("e.role").alias("to"))
    so_far = Window.partitionBy("conv").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    edits = edits.filter("edit <> ''").withColumn("n", F.count_if(F.col("edit") != "I").over(so_far))
    edits = edits.withColumn("position", F.count_if(F.col("edit") != "D").over(so_far) - 1).filter("edit <> 'D'")
    order = Window.partitionBy("conv").orderBy("turn", "role", "text", F.col("fault") == "duplicate")
    read = _faults(turns, conv_col, turn_col, role_col, text_col).withColumn("_n", F.row_number().over(order)).select(
        F.col("conv").alias("_conv"), "_n", F.col("role").alias("_role"), "text")
    kept = edits.join(read, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("n") == F.col("_n")) & (F.col("edit") != "I"), "left")
    role = F.when(F.col("edit") == "K", F.col("_role")).when(F.col("to") == "u", "user").otherwise("assistant")
    return kept.select(F.col("conv").alias(conv_col), "position", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
