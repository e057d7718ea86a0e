"""Repairing the structure of conversations at the least cost.

A sound conversation may start with a system turn, and goes on with pairs of a user and an
assistant turn. Four edits lead there, named by their letters in an audit:

* ``K``, keep a turn: free;
* ``R``, give it the role of user or assistant: 1;
* ``D``, delete it: 2. Blank and repeated turns must go;
* ``I``, insert an empty user or assistant turn: 5.

A truncated turn costs 5 more unless it is deleted. Of equally cheap audits, the first in
alphabetical order counts.

The best audit is found turn by turn. For each role that a repaired conversation
may end with so far, the cheapest audit is kept as a chain of linked edits.
Audits share their beginnings, so one more edit costs one more link. Each link
knows its ancestors at distances of powers of two and a rolling hash of all
edits up to it. Two equally cheap audits are compared by searching for the end
of their longest common beginning with these hashes. That both then hang on one
link proves the hashes right; if they don't, the links are compared one by one.

Turns pass through a task in order, and edits on which all audits agree are given out
at once. A conversation of any length thus needs memory only for turns that can
still be repaired in several ways, and for its audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# No end of an audit costs more than this beyond what it costs after another beginning.
_CATCH_UP = 10
_SPACE = " \t\n\v\f\r"
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
# Turns after which edits are given out.
_SETTLE = 256

SUMMARY = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
TURNS = "conv_id {id}, position long, edit string, role string, text string"


class Edit:
    """The last edit of an audit, linked to the edits before it."""
    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, before: Edit | None, letter: str):
        self.letter = letter
        self.depth, self.hash, self.up = 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
            self.up = up = [before]
            while len(up[-1].up) >= len(up):
                up.append(up[-1].up[len(up) - 1])

    def at(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit


def _parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two audits differ; one edit twice if one audit begins the other."""
    depth = min(a.depth, b.depth)
    a, b = a.at(depth), b.at(depth)
    if a is b:
        return a, b
    x, y = a, b
    for k in range(len(a.up) - 1, -1, -1):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    if x.up[0] is not y.up[0]:  # different edits with equal hashes
        x, y = a, b
        while x.up[0] is not y.up[0]:
            x, y = x.up[0], y.up[0]
    return x, y


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether audit ``a`` stands before audit ``b`` in alphabetical order."""
    x, y = _parting(a, b)
    return a.depth < b.depth if x is y else x.letter < y.letter


class Repair:
    """The cheapest repair of one conversation, whose turns are added in order."""

    def __init__(self):
        # Cheapest audit by the role that the repaired turns end with: none, s, u or a.
        self.best = {"": (0, Edit(None, ""))}
        self.turns, self.gone = [], [0]  # gone: turns that had to go before each of turns, and after the last
        self.settle_at, self.last, self.cost = _SETTLE, "", 0

    @staticmethod
    def _offer(best: dict, end: str, cost: int, before: Edit, letter: str) -> None:
        held = best.get(end)
        if held is None or cost < held[0]:
            best[end] = cost, Edit(before, letter)
        elif cost == held[0]:
            edit = Edit(before, letter)
            if comes_first(edit, held[1]):
                best[end] = cost, edit

    def _insert(self) -> None:
        """Consider inserted turns. Two at most are ever of use, a user's and an assistant's."""
        for ends, new in ((("", "s", "a"), "u"), (("u",), "a")):
            for end in ends:
                if end in self.best:
                    cost, edit = self.best[end]
                    self._offer(self.best, new, cost + INSERT, edit, "I")

    def delete(self) -> None:
        """A turn that has to go. Inserted turns follow it, since ``D`` comes before ``I``."""
        self.gone[-1] += 1
        self.cost += DELETE

    def add(self, role: str, text: str, truncated: bool) -> Iterator[tuple[str, str | None, str | None]]:
        """The next turn; gives out the edits that are settled by now, as :meth:`finish` does."""
        self._insert()
        best, initial, more = {}, role[:1], TRUNCATED * truncated
        for end, (cost, edit) in self.best.items():
            self._offer(best, end, cost + DELETE, edit, "D")
            due = "a" if end == "u" else "u"
            if initial == due or initial == "s" and end == "":
                self._offer(best, initial, cost + more, edit, "K")
            if initial != due:
                self._offer(best, due, cost + more + REROLE, edit, "R")
        least = min(cost for cost, _ in best.values())
        self.best = {end: b for end, b in best.items() if b[0] <= least + _CATCH_UP}
        self.turns.append((role, text))
        self.gone.append(0)
        if len(self.turns) >= self.settle_at:
            yield from self._settle()
            self.settle_at = max(_SETTLE, 2 * len(self.turns))

    def _settle(self) -> Iterator[tuple[str, str | None, str | None]]:
        """Give out the edits that all audits begin with, and link the others anew."""
        edits = [edit for _, edit in self.best.values()]
        shared = edits[0]
        for edit in edits[1:]:
            x, y = _parting(shared, edit)
            shared = x if x is y else x.up[0]
        yield from self._apply(shared)
        moved = {shared: Edit(None, "")}
        for end, (cost, edit) in self.best.items():
            new = []
            while edit not in moved:
                new.append(edit)
                edit = edit.up[0]
            for old in reversed(new):
                moved[old] = Edit(moved[old.up[0]], old.letter)
            self.best[end] = cost, moved[new[0] if new else edit]

    def _apply(self, edit: Edit) -> Iterator[tuple[str, str | None, str | None]]:
        letters = []
        while edit.up:
            letters.append(edit.letter)
            edit = edit.up[0]
        done = 0
        for letter in reversed(letters):
            if self.gone[done]:
                yield "D" * self.gone[done], None, None
                self.gone[done] = 0
            role, text = ("", "") if letter == "I" else self.turns[done]
            done += letter != "I"
            if letter in "IR":
                role = "assistant" if self.last == "u" else "user"
            if letter == "D":
                yield letter, None, None
            else:
                self.last = role[:1]
                yield letter, role, text
        del self.turns[:done], self.gone[:done]

    def finish(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The remaining edits in order, as ``(letters, role, text)``; deleted turns have neither."""
        self._insert()
        (cost, edit), *other = [self.best[end] for end in ("", "a") if end in self.best]
        for c, e in other:
            if c < cost or c == cost and comes_first(e, edit):
                cost, edit = c, e
        self.cost += cost
        yield from self._apply(edit)
        if self.gone[0]:
            yield "D" * self.gone[0], None, None


def _edits(turns: Iterator[tuple], counts: dict) -> Iterator[tuple[str, str | None, str | None]]:
    """Repair the turns ``(turn, role, text, repeated)`` of one conversation and count its faults."""
    repair, before, latest = Repair(), None, None
    counts |= dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    for turn, role, text, repeated in turns:
        if turn is not None:
            if latest is not None and turn > latest:
                counts["gaps"] += turn - latest - 1
            latest = turn
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        before = role[:1]
        said = text.rstrip(_SPACE)
        if not said or repeated:
            counts["duplicate" if said else "blank"] += 1
            repair.delete()
        else:
            truncated = said[-1] not in ".!?"
            counts["truncated"] += truncated
            yield from repair.add(role, text, truncated)
    yield from repair.finish()
    counts["cost"] = repair.cost


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, group in groupby(rows, itemgetter(0)):
        yield conv_id, (row[1:] for row in group)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation in order, with ``repeated``: whether the same was said before.

    One shuffle by conversation serves both the window and the order; both sorts can spill.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(order[0])
    said = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *said).repartition("conv_id")
            .withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", *order))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and fingerprint of every conversation of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text counts as one
    blank; turns without number come first. Turns that share a number are ordered by role and text. Rows
    without ``conv_id`` are one conversation. Other columns are ignored.

    Returns one row per conversation: ``conv_id``, ``gaps`` (turn numbers missing), the turns that are
    ``blank``, else ``duplicate`` (role and text came before), else ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end), ``illegal`` (neighbours whose roles can't follow each other), the ``cost`` and
    letters (``audit``) of the cheapest repair, and ``repaired_sha256`` of its lines ``role:text``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        rows = []
        for conv_id, said in _by_conversation(batches):
            counts, audit, digest, first = {}, [], hashlib.sha256(), True
            for letters, role, text in _edits(said, counts):
                audit.append(letters)
                if role is not None:
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
            rows.append({"conv_id": conv_id, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = _arrow_schema(turns, SUMMARY.format(id=kind))
    return _in_order(turns).mapInArrow(run, SUMMARY.format(id=kind))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    Takes what :func:`audit_conversations` takes. Returns ``conv_id``, ``position`` (from 0), ``edit``
    (``K``, ``R`` or ``I``), ``role`` and ``text``. A conversation of which nothing is left has no rows.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        rows, held = [], 0
        for conv_id, said in _by_conversation(batches):
            position = 0
            for letters, role, text in _edits(said, {}):
                if role is None:
                    continue
                rows.append({"conv_id": conv_id, "position": position, "edit": letters, "role": role, "text": text})
                position, held = position + 1, held + len(text)
                if len(rows) == 10_000 or held > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = _arrow_schema(turns, TURNS.format(id=kind))
    return _in_order(turns).mapInArrow(run, TURNS.format(id=kind))


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    return df.sparkSession.createDataFrame([], schema).toArrow().schema
