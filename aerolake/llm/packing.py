"""Packing documents into training sequences of several lengths without padding.

Each document goes to the shortest context length (tier) that holds it whole;
what exceeds the longest tier fills windows of its own. A tier collects a few
hundred documents and then builds full windows: the longest document first,
then whole documents of this or a shorter tier that fit the gap. Only when
none fits is a document cut to close the window. Windows of one tier are
grouped into steps of equal token count.

Every task packs the rows it reads, so nothing is shuffled, and memory is
bounded by the documents that wait in the tiers.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aerolake.llm import words
from aerolake.llm.encoding import worker_encoder

TIERS = (256, 512, 1024, 2048)
# Pieces that may wait in one tier before its windows are built.
WAITING = 512

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens int, step_id long")


class Piece(NamedTuple):
    """Part of a document; pieces sort by length, then by arrival."""

    length: int
    order: int
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Packs pieces into full windows of the tiers' lengths (powers of two)."""

    def __init__(self, tiers=TIERS, step_tokens: int = 64 * 2048, first_id: int = 0):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.waiting: dict[int, list[Piece]] = {t: [] for t in self.tiers}
        self.next_sequence = self.next_step = first_id
        self.steps: dict[int, tuple[int, int]] = {}  # tier: its open step and the tokens in it
        self.order = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; yields the rows of windows that became full."""
        longest, at, n = self.tiers[-1], 0, len(ids)
        while n - at >= longest:
            yield from self._window([Piece(longest, 0, doc_id, at, ids[at:at + longest], n)])
            at += longest
        if at < n:
            yield from self._route(Piece(n - at, self._tick(), doc_id, at, ids[at:], n))

    def finish(self) -> Iterator[tuple]:
        """Pack what still waits. The last tokens go to windows of smaller powers of two."""
        for tier in self.tiers:
            self._push_up(tier)
        rest = self.waiting[self.tiers[-1]]
        total = sum(p.length for p in rest)
        while total:
            size = min(self.tiers[-1], 1 << (total.bit_length() - 1))
            yield from self._fill(size, [rest])
            total -= size

    def _push_up(self, tier: int) -> None:
        top = self.waiting[self.tiers[-1]]
        if self.waiting[tier] is not top:
            for p in self.waiting[tier]:
                insort(top, p)
            self.waiting[tier] = []

    def _tick(self) -> int:
        self.order += 1
        return self.order

    def _route(self, piece: Piece) -> Iterator[tuple]:
        tier = next(t for t in self.tiers if piece.length <= t)
        insort(self.waiting[tier], piece)
        if len(self.waiting[tier]) > WAITING:
            pools = [self.waiting[t] for t in self.tiers if t <= tier][::-1]
            while len(self.waiting[tier]) > WAITING // 2 and sum(p.length for p in self.waiting[tier]) >= tier:
                yield from self._fill(tier, pools)

    def _fill(self, size: int, pools: list[list[Piece]]) -> Iterator[tuple]:
        """One full window of ``size``, taken from ``pools``, longer documents first."""
        gap, window = size, []
        while gap:
            for pool in pools:
                at = bisect_right(pool, gap, key=lambda p: p.length)
                if at:
                    piece = pool.pop(at - 1)
                    break
            else:  # nothing fits whole: cut the shortest document that waits
                pool = next(p for p in pools if p)
                p = pool.pop(0)
                piece = p._replace(length=gap, ids=p.ids[:gap])
                rest = p._replace(length=p.length - gap, start=p.start + gap, ids=p.ids[gap:], order=self._tick())
                insort(pool, rest)
            window.append(piece)
            gap -= piece.length
        yield from self._window(window)

    def _window(self, pieces: list[Piece]) -> Iterator[tuple]:
        size = sum(p.length for p in pieces)
        step, held = self.steps.get(size, (None, self.step_tokens))
        if held + size > self.step_tokens:
            step, held = self.next_step, 0
            self.next_step += 1
        self.steps[size] = step, held + size
        offset, sequence = 0, self.next_sequence
        self.next_sequence += 1
        for p in pieces:
            yield (p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, sequence, offset, size, step)
            offset += p.length


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, tiers=TIERS,
                   step_tokens: int = 64 * 2048) -> DataFrame:
    """Pieces of all rows of ``docs`` (``doc_id``, ``text``) in packed sequences.

    A document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Every id lies in exactly one piece. A sequence holds as
    many tokens as one of ``tiers``; only the last few of a task hold a
    smaller power of two. None needs padding.

    One row per piece: ``doc_id``, ``start`` in its document, ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``sequence_tokens`` and
    ``step_id``. Rows that repeat a ``doc_id``, or lack one, are documents of
    their own. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches):
        encoder = worker_encoder(tokenizer.value)
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)
        for batch in words.small_batches(batches):
            ids, counts = encoder.encode(batch.column(1).to_pylist())
            rows, at = [], 0
            for doc_id, n in zip(batch.column(0).to_pylist(), counts.tolist()):
                rows.extend(packer.add(doc_id, np.append(ids[at:at + n], np.uint32(end_id))))
                at += n
            if rows:
                yield to_batch(rows)
        rows = list(packer.finish())
        if rows:
            yield to_batch(rows)

    def to_batch(rows):
        kinds = [pa.int32() if n == "sequence_tokens" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
