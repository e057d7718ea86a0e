"""Near-duplicate embeddings by random-hyperplane sign hashing.

A vector's code in a table is the signs of its products with a few random
hyperplanes, so vectors at a small angle often share a code. Only vectors that
do are compared, by their exact cosine. The number of bits grows with the
number of vectors, which keeps buckets small, and the number of tables follows
from it, which keeps the chance of finding a pair the same at every size.

A bucket may still be large, for instance for thousands of near copies. It is
then cut into blocks, and pairs of blocks are compared in separate tasks. Pairs
are never written out: a comparison returns one row per vector, with the number
of its links and one vector of its component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.components import connected_components
from aerolake.plans.materialize import materialize

# Vectors that share a code on average, and vectors that one side of a comparison holds.
BUCKET = 128
BLOCK = 512


def hash_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """``(bits, tables)`` that find a pair at exactly ``cosine`` with chance ``recall``."""
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET))) if vectors > BUCKET else 4
    same_code = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_code))


def _unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    v = v.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _coder(bits: int, tables: int, seed: int):
    """Adds the codes of each vector, one per table, to batches of ``id``, ``copies`` and ``v``."""

    def code(batches):
        for batch in batches:
            values = batch.column(2)
            sizes, flat = values.value_lengths().to_numpy(), values.flatten().to_numpy()
            begin = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                v = _unit(flat[begin[rows][:, None] + np.arange(size)])
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                signs = (v @ planes > 0).reshape(len(v), tables, bits)
                codes = (signs @ (1 << np.arange(bits))).ravel()
                offsets = pa.array(np.arange(len(v) + 1) * tables, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(rows)) for c in batch.columns), pa.ListArray.from_arrays(offsets, pa.array(codes))],
                    names=["id", "copies", "v", "codes"])

    return code


def _comparer(cosine: float):
    """Compares two blocks of a bucket, or one block with itself."""

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, codes, second = (table["id"].to_numpy(), table["copies"].to_numpy(), matrix(table["codes"]),
                                      table["second"].to_numpy(zero_copy_only=False))
        v = _unit(matrix(table["v"]))
        one_block = table["a"][0] == table["b"][0]
        left, right = (np.arange(len(ids)),) * 2 if one_block else (np.flatnonzero(~second), np.flatnonzero(second))
        a, b = np.nonzero(v[left] @ v[right].T >= cosine)
        a, b = left[a], right[b]
        if one_block:
            a, b = a[a < b], b[a < b]
        for earlier in range(table["t"][0].as_py()):  # a pair counts in the first table where its codes agree
            new = codes[a, earlier] != codes[b, earlier]
            a, b = a[new], b[new]
        n = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        return pa.table({"id": ids, "n": n, "root": _smallest_reachable(ids, a, b)}).filter(pa.array(n > 0))

    return compare


def _smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links from ``a`` to ``b``."""
    root = ids.copy()
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    return root


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99,
                           seed: int = 20260302) -> DataFrame:
    """Near-duplicate groups of the rows of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors link if their cosine, in double precision, is ``cosine`` or
    more. A pair at exactly that cosine is found with chance ``recall``, a
    closer one more surely; none below it is linked. Vectors that are null,
    empty or zero, or hold a null or non-finite component, link with nothing.
    Vectors of different lengths do not link.

    One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable, itself
    included) and ``kept`` (whether that is its own id). Rows that repeat a
    ``vec_id`` are one node whose links count together. A row without
    ``vec_id`` is linked with nothing. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("v"))
    usable = F.expr("vec_id is not null and exists(v, x -> x != 0) and "
                    "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    # Equal vectors are compared once, for all their rows.
    distinct = materialize(rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    bits, tables = hash_tables(distinct.count(), cosine, recall)
    coded = distinct.select("id", "copies", "v").mapInArrow(
        _coder(bits, tables, seed), T.StructType([*(distinct.schema[c] for c in ("id", "copies", "v")),
                                                  T.StructField("codes", T.ArrayType(T.LongType()))]))
    coded = materialize(coded)

    placed = coded.select("*", F.size("v").alias("dim"), F.posexplode("codes").alias("t", "code"))
    bucket = ["dim", "t", "code"]
    blocks = (placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"))
    placed = placed.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every block meets itself and each other block of its bucket.
    meetings = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "id", "copies", "v", "codes", *bucket, F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
        (F.col("block") > F.col("other")).alias("second"))
    links = materialize(meetings.groupBy(*bucket, "a", "b").applyInArrow(_comparer(cosine), "id long, n long, root long"))

    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(counts, "id", "left").join(components, "id", "left")
               .select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = rows.where(usable).join(classes, "v").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
