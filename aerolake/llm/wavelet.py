"""Token files as wavelet matrices.

A shard's token ids are stored bit by bit: one plane per binary digit, each
in the order that the digits above it give (Claude and Navarro, "The Wavelet
Matrix", 2012). With the number of ones before each block, one compressed
file answers which token stands at a place, how often a token occurs before
a place and where its occurrences are, without decoding the rest.

Documents are written in ascending ``doc_id`` order, range-partitioned so that
every task writes its own part of that order.
"""

from __future__ import annotations

import json
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm import words
from aerolake.llm.encoding import worker_encoder
from aerolake.llm.files import new_file, open_folder
from aerolake.plans.materialize import materialize

MAGIC = b"WVM1"
_BLOCK = 512  # bits between two stored counts of ones
# Tokens that one file holds, beyond its last document.
FILE_TOKENS = 4_000_000

FILES = "path string, part int, file int, tokens long, documents long"


class WaveletMatrix:
    """Access, counting and search over a fixed sequence of small integers."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray]):
        self.size, self.zeros, self.planes = size, zeros, planes  # planes: packed bits, highest digit first
        self.ones = [np.concatenate([[0], np.cumsum(_ones_per_block(p))]) for p in planes]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        tokens = tokens.astype(np.uint16 if digits <= 16 else np.uint32)
        zeros, planes = [], []
        for digit in reversed(range(digits)):
            bit = (tokens >> digit & 1).astype(bool)
            planes.append(np.packbits(bit, bitorder="little"))
            low = tokens[~bit]
            zeros.append(len(low))
            tokens = np.concatenate([low, tokens[bit]])
        return cls(len(tokens), zeros, planes)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (at & 7) & 1

    def _rank(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block = at // _BLOCK
        part = self.planes[level][block * _BLOCK >> 3:(at + 7) >> 3]
        bits = np.unpackbits(part, bitorder="little", count=at - block * _BLOCK)
        return int(self.ones[level][block]) + int(bits.sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) such bit of a plane."""
        ones = self.ones[level]
        count = ones if bit else np.minimum(np.arange(len(ones)) * _BLOCK, self.size) - ones
        block = int(np.searchsorted(count, k, side="right")) - 1
        part = self.planes[level][block * _BLOCK >> 3:(block + 1) * _BLOCK >> 3]
        bits = np.unpackbits(part, bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - int(count[block])])

    def access(self, at: int) -> int:
        """The token at a place."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._rank(level, at)
            token = token << 1 | bit
            at = zeros + ones if bit else at - ones
        return token

    def _range(self, token: int, upto: int) -> tuple[int, int]:
        """Where the token's occurrences before ``upto`` stand below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        a, b = 0, upto
        for level, zeros in enumerate(self.zeros):
            x, y = self._rank(level, a), self._rank(level, b)
            a, b = (zeros + x, zeros + y) if token >> (len(self.zeros) - 1 - level) & 1 else (a - x, b - y)
        return a, b

    def rank(self, token: int, upto: int | None = None) -> int:
        """Occurrences of a token, or of those before a place."""
        a, b = self._range(token, self.size if upto is None else upto)
        return b - a

    def select(self, token: int, k: int) -> int:
        """Place of the token's ``k``-th occurrence, counted from 0."""
        a, b = self._range(token, self.size)
        if not 0 <= k < b - a:
            raise IndexError(k)
        at = a + k
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for digit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            bit = np.unpackbits(plane, bitorder="little", count=self.size).astype(bool)
            above = np.empty_like(out)
            above[~bit] = out[:zeros]
            above[bit] = out[zeros:] | kind(1 << digit)
            out = above
        return out.astype(np.uint32)


def _ones_per_block(plane: np.ndarray) -> np.ndarray:
    whole = np.zeros(-(-len(plane) * 8 // _BLOCK) * _BLOCK // 8, np.uint8)
    whole[:len(plane)] = plane
    return np.bitwise_count(whole.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.int64)


def write_shard(doc_ids: list, counts: np.ndarray, tokens: np.ndarray) -> bytes:
    """File content: magic, header length, JSON header, then documents and planes, compressed."""
    matrix = WaveletMatrix.of(tokens)
    parts = [json.dumps(doc_ids).encode(), counts.astype("<i8").tobytes(), *(p.tobytes() for p in matrix.planes)]
    codec = pa.Codec("zstd", 1)
    packed = [codec.compress(p, asbytes=True) for p in parts]
    header = json.dumps({"tokens": matrix.size, "documents": len(doc_ids), "zeros": matrix.zeros,
                         "parts": [[len(p), len(z)] for p, z in zip(parts, packed)]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *packed])


def read_shard(content: bytes) -> tuple[list, np.ndarray, WaveletMatrix]:
    """``(doc_ids, tokens per document, matrix)`` of a file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    at = 8 + struct.unpack("<I", content[4:8])[0]
    header, codec, parts = json.loads(content[8:at]), pa.Codec("zstd"), []
    for size, packed in header["parts"]:
        parts.append(codec.decompress(content[at:at + packed], size, asbytes=True))
        at += packed
    planes = [np.frombuffer(p, np.uint8) for p in parts[2:]]
    return json.loads(parts[0]), np.frombuffer(parts[1], "<i8"), WaveletMatrix(header["tokens"], header["zeros"], planes)


def write_tokens(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode all rows of ``docs`` (``doc_id``, ``text``) into token files in ``folder``.

    Every document is its ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Documents ascend by ``doc_id`` over the files, null ids
    first. Returns the table of files: ``path``, ``part`` and ``file`` (the
    files' order), ``tokens``, ``documents``.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches):
        encoder, part, ids, counts, tokens, file = worker_encoder(tokenizer.value), \
            TaskContext.get().partitionId(), [], [], [], 0

        def save():
            system, path = new_file(folder, ".wvm")
            size, all_tokens = np.concatenate(counts), np.concatenate(tokens)
            with system.open_output_stream(path) as out:
                out.write(write_shard(ids, size, all_tokens))
            return pa.RecordBatch.from_pylist(
                [{"path": path, "part": part, "file": file, "tokens": len(all_tokens), "documents": len(ids)}],
                pa.schema({"path": pa.string(), "part": pa.int32(), "file": pa.int32(), "tokens": pa.int64(),
                           "documents": pa.int64()}))

        for batch in words.small_batches(batches):
            got, n = encoder.encode(batch.column(1).to_pylist())
            ids += batch.column(0).to_pylist()
            counts.append(n + 1)
            tokens.append(np.insert(got, np.cumsum(n), end_id).astype(np.uint32))
            if sum(map(len, tokens)) >= FILE_TOKENS:
                yield save()
                ids, counts, tokens, file = [], [], [], file + 1
        if ids:
            yield save()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, FILES))


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Documents read back from token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers)."""

    def read(batches):
        system = open_folder(folder)[0]
        for batch in batches:
            for file in batch.to_pylist():
                with system.open_input_stream(file["path"]) as stream:
                    ids, counts, matrix = read_shard(stream.read())
                ends, tokens = np.cumsum(counts), matrix.tokens()
                crc = [zlib.crc32(tokens[b - n:b]) for b, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(ends - counts + file["before"]), pa.array(counts),
                     pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One small row per file of millions of tokens.
    order = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    begun = files.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    cores = files.sparkSession.sparkContext.defaultParallelism
    spread = begun.select("path", "before").repartition(max(cores, files.rdd.getNumPartitions()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
