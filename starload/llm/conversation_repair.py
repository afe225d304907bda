"""Check the structure of conversations and find the cheapest edits that put it right.

A sound conversation has turns of user and assistant in alternation, user first and assistant last, after one system message
at most. Each row is kept, given another role or deleted, and empty turns can be inserted. The cheapest edits are found row by row: for
each role that the repaired text can end with, the search keeps one path. The letters of its edits are its audit.

Paths share their beginnings as linked nodes. A node knows its ancestors 1, 2, 4, ... steps up and a rolling hash of its audit, so two
equally cheap paths are compared where they first differ, which is found by halving and then verified letter by letter.
What all paths agree on is settled now and then, and only the rest stays in memory. The repaired texts are hashed on the way,
so that a conversation of any length passes through as a stream of sorted rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text import BATCH_ROWS

#: Costs of edits; a truncated row that is not deleted costs more.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Rows between two settlements of what all paths agree on, at least.
SETTLE_ROWS = 4096

MODULUS, BASE = (1 << 61) - 1, 1_000_003

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

#: The role that may follow each end of a repaired text, where "" is the start.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


class Edit:
    """One edit, behind all those before it."""

    __slots__ = ("depth", "hash", "letter", "up")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.depth, self.hash, self.up = letter, 0, 0, []
        if before:
            self.depth = before.depth + 1
            self.hash = (before.hash * BASE + ord(letter)) % MODULUS
            while before:
                self.up.append(before)
                step = len(self.up) - 1
                before = before.up[step] if step < len(before.up) else None

    def at(self, depth: int) -> Edit:
        """The ancestor at ``depth``."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> str:
        """All letters from the root on."""
        found, node = [], self
        while node.up:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the audit of ``a`` is smaller than that of ``b``; both hang from one root."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    differ = None
    if x.hash != y.hash:
        for step in range(len(x.up) - 1, -1, -1):
            if step < len(x.up) and x.up[step].hash != y.up[step].hash:
                x, y = x.up[step], y.up[step]
        differ, x, y = (x.letter, y.letter), x.up[0], y.up[0]
    while x is not y:  # equal hashes promise equal letters; an earlier difference would be a collision
        if x.letter != y.letter:
            differ = x.letter, y.letter
        x, y = x.up[0], y.up[0]
    return differ[0] < differ[1] if differ else a.depth < b.depth


class Path:
    """The cheapest edits so far for one end of the repaired text, and the hash of that text."""

    __slots__ = ("cost", "digest", "edit")

    def __init__(self, cost: int, edit: Edit, digest):
        self.cost, self.edit, self.digest = cost, edit, digest


class Repair:
    """The cheapest repair of one conversation, row by row."""

    def __init__(self):
        self.settled: list[str] = []
        self.rows = 0
        self.settle_at = SETTLE_ROWS
        self.paths = {"": Path(0, Edit(), hashlib.sha256())}
        self._insert()

    def _offer(self, paths: dict, end: str, source: Path, cost: int, letter: str, line: tuple | None) -> None:
        """Keep a longer path if it is the best with its end; ``line`` (first, role, text) is what it adds to the repaired text."""
        cost += source.cost
        known = paths.get(end)
        if known and known.cost < cost:
            return
        edit = Edit(letter, source.edit)
        if known and known.cost == cost and not comes_first(edit, known.edit):
            return
        digest = source.digest
        if line:
            digest = digest.copy()
            digest.update(("" if line[0] else "\n").encode() + f"{line[1]}:{line[2]}".encode())
        paths[end] = Path(cost, edit, digest)

    def _insert(self) -> None:
        """Let every path go on with an inserted turn; two in a row are never cheaper than a deletion."""
        for end in ("", "s", "a", "u"):
            if end in self.paths:
                role = NEXT[end]
                self._offer(self.paths, role[0], self.paths[end], INSERT, "I", (end == "", role, ""))

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        paths: dict = {}
        for end, path in self.paths.items():
            self._offer(paths, end, path, DELETE, "D", None)
            if must_go:
                continue
            extra, fits = TRUNCATED * truncated, NEXT[end]
            if role[:1] == fits[0] or (role[:1] == "s" and end == ""):
                self._offer(paths, role[0], path, extra, "K", (end == "", role, text))
            if role != fits:
                self._offer(paths, fits[0], path, RENAME + extra, "R", (end == "", fits, text))
        self.paths = paths
        self._insert()
        self.rows += 1
        if self.rows >= self.settle_at:
            self._settle()

    def _settle(self) -> None:
        """Write down what all paths have in common and link the rest anew."""
        audits = [path.edit.letters() for path in self.paths.values()]
        shared, root = os.path.commonprefix(audits), Edit()
        self.settled.append(shared)
        for path, audit in zip(self.paths.values(), audits, strict=True):
            path.edit = root
            for letter in audit[len(shared) :]:
                path.edit = Edit(letter, path.edit)
        self.settle_at = self.rows + max(SETTLE_ROWS, 2 * max(len(a) - len(shared) for a in audits))

    def result(self) -> tuple[int, str, str]:
        """The cost, the audit and the digest of the repaired conversation."""
        nothing, whole = self.paths[""], self.paths["a"]
        best = whole
        if nothing.cost < whole.cost or (nothing.cost == whole.cost and comes_first(nothing.edit, whole.edit)):
            best = nothing
        return best.cost, "".join(self.settled) + best.edit.letters(), best.digest.hexdigest()


def check_conversation(rows: Iterable[tuple]) -> tuple:
    """The values of REPORT for the rows (turn, role, text, fault) of one conversation, in their order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    turns = illegal = 0
    repair = Repair()
    for turn, role, text, fault in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            illegal += 1
        before = role[:1]
        if fault:
            faults[fault] += 1
        repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    gaps = 0 if first is None else last - first + 1 - turns
    return gaps, *faults.values(), illegal, *repair.result()


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, text): its faults, and the cheapest repair.

    ``gaps`` counts missing turn numbers. A row is ``blank`` without any character but white space, a ``duplicate`` when its role and text
    came before, or ``truncated`` when it does not end in ``.``, ``!`` or ``?``; the first that holds counts. ``illegal`` counts
    neighbours whose roles do not follow each other. ``audit`` has a letter per edit: Keep, Rename the role, Delete, Insert.
    Of equally cheap repairs the one with the smallest audit is taken. ``repaired_sha256`` is the digest of the repaired lines
    ``role:text``.

    Rows are taken by turn, null turns first, then by role and text. Null roles and texts count as empty. Null ``conv_id`` are one
    conversation. Those in ``conversations`` (conv_id) without a message get zeros, an empty audit and the digest of nothing.
    An empty table gives an empty result; other columns are ignored.
    """
    messages.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(True).alias("said"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    white = r"[\x20\x09-\x0D]"
    alike = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    fault = (
        F.when(~F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.regexp_like("text", F.lit(rf"[.!?]{white}*\z")), "truncated")
    )
    ordered = (
        rows.repartition("conv_id")
        .withColumn("copy", F.row_number().over(alike))
        .select("conv_id", "turn", "role", "text", "said", "copy", fault.alias("fault"))
        .sortWithinPartitions("conv_id", F.col("said").isNull(), "turn", "role", "text", "copy")
        .drop("copy")
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = pa.null()

        def stream() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("conv_id").type
                yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)

        def pack(found: list[tuple]) -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        found = []
        for conv_id, rows_said in groupby(stream(), key=lambda row: row[0]):
            found.append((conv_id, *check_conversation(row[1:4] + row[5:] for row in rows_said if row[4])))
            if len(found) == BATCH_ROWS:
                yield pack(found)
                found = []
        if found:
            yield pack(found)

    names = ["conv_id", *[column.split()[0] for column in REPORT.split(", ")]]
    return ordered.mapInArrow(check, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {REPORT}")
