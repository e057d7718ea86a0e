"""Linking near-duplicate texts by the overlap of their word n-grams.

A grouped prefix join. Every document is its set of n-grams, in one order
for all: rare n-grams first. If two sets overlap enough, they share one of
the first few n-grams, the prefix. So only documents that meet in a prefix
n-gram are compared:

1. Documents with equal sets are one class, joined by a digest.
2. Classes with the same prefix and the same size form one group. The groups
   meet in their n-grams; size and position rule most pairs out. The classes of
   one group meet in its first n-gram, also if no other group has it.
3. In each meeting, every group is first verified against the group whose
   prefix has the n-gram earliest. In a cluster of copies that is the text
   nearest to the original, so one comparison per member already joins most
   of the cluster.
4. Members that could still be alike but are not yet in one component are
   expanded to pairs and verified. No pair inside a component is ever made.

The result is exact: every link between components is verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm import words
from aerolake.llm.components import connected_components
from aerolake.plans.broadcast import small_side
from aerolake.plans.materialize import materialize

# n-grams that are put last in the order, because many documents hold them. The
# list only makes prefixes selective; an n-gram missing here costs time, not links.
MAX_COMMON = 500_000
# An n-gram counts as repeated in a batch of documents from this many on.
_REPEATED = 3
# Values by which the n-grams of a set are tallied, a power of two.
_TALLY = 256
# Stands for no n-gram; n-grams are not negative.
_NO_GRAM = -1
# Ids of 8 bytes each that are sent to all tasks at most.
MAX_SENT_IDS = 2_000_000


def _sets(texts: pa.Array, n: int, common: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted set of n-grams of each text.

    The six highest bits of an n-gram tell how common it is, so that rare
    ones come first; the others are its hash.
    """
    hashes, counts = words.word_hashes(texts, words.NOT_SPACE)
    grams, runs = words.word_runs(hashes, counts, n)
    grams >>= np.uint64(7)
    if common is not None and len(common):
        known = common & np.uint64((1 << 57) - 1)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        grams = np.where(known[at] == grams, common[at], grams)
    for part in np.split(grams, np.cumsum(runs)[:-1]):
        part.sort()
        yield part[np.append(True, part[1:] != part[:-1])] if len(part) else part


def _common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """The n-grams in most documents, with their frequency class in the high bits."""

    def count(batches):
        for batch in batches:
            found = [s for part in words.small_batches([batch], 0) for s in _sets(part.column(0), n)]
            grams, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= _REPEATED
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[often].astype(np.int64)), pa.array(times[often].astype(np.int64))],
                names=["gram", "times"])

    top = (docs.select("text").mapInArrow(count, "gram long, times long")
           .groupBy("gram").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "gram").limit(MAX_COMMON).toArrow())
    gram = top["gram"].to_numpy().astype(np.uint64)
    level = np.minimum(np.log2(top["times"].to_numpy().astype(float)).astype(np.uint64) + np.uint64(1), np.uint64(62))
    order = np.argsort(gram)
    return (gram | (level << np.uint64(57)))[order]


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-size * percent // 100) + 1


def _may_overlap(percent: int, size_a: str, pos_a: str, size_b: str, pos_b: str) -> str:
    """SQL for: two sets whose first common n-gram stands at these positions may
    be alike. Sets of sizes s and t are alike only if they share at least
    ``percent * (s + t) / (100 + percent)`` n-grams, and from the first common
    one on they share no more than are left."""
    return (f"(100 + {percent}) * least({size_a} - {pos_a}, {size_b} - {pos_b})"
            f" >= {percent} * ({size_a} + {size_b})")


def near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Near-duplicate class of every document of ``docs`` (``doc_id``, ``text``).

    Words are what stands between spaces, tabs and line ends; ASCII letters
    are lower-cased. Two documents link when their sets of ``n``-word
    shingles share at least ``percent`` hundredths of their union. A text of
    fewer words is one shingle. A null or blank text has none and links with
    nothing.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links. Rows that
    repeat a ``doc_id`` count as one document. A row with a null ``doc_id``
    takes the component of equal texts, or null if it has none. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    common = spark.sparkContext.broadcast(_common_ngrams(docs, n))

    def sketch(batches):
        for batch in words.small_batches(batches):
            ids, size, digest, group, prefix = batch.column(0), [], [], [], []
            for s in _sets(batch.column(1), n, common.value):
                size.append(len(s))
                a, b = words.mix(s), words.mix(s ^ np.uint64(0x5DEECE66D))
                digest.append(np.array([a.sum(), b.sum()], np.uint64).tobytes())
                p = s[:_prefix_length(len(s), percent)] if len(s) else s
                group.append(int(words.mix(words.mix(p) + np.arange(len(p), dtype=np.uint64)).sum().astype(np.int64))
                             ^ len(s))
                prefix.append(p.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(group, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64()))], names=["doc_id", "size", "digest", "grp", "prefix"])

    sketches = materialize(docs.mapInArrow(
        sketch, "doc_id long, size long, digest binary, grp long, prefix array<long>"))
    members = sketches.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.any_value("size").alias("size"), F.any_value("grp").alias("grp"))
    members = materialize(members.where("node is not null"))
    meetings = materialize(_meetings(sketches, percent))

    first = _verified(docs, _first_pairs(members, meetings), n, percent, common)
    joined = connected_components(first.where("alike"))
    rest = _remaining_pairs(members, meetings, joined, percent).join(first, ["a", "b"], "left_anti")
    second = _verified(docs, rest, n, percent, common)
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(
        second.where("alike").select("a", "b"))
    component = connected_components(links)

    of_set = (members.join(component, members.node == component.id, "left")
              .select("digest", F.coalesce("component", "node").alias("of_set")))
    return (sketches.join(of_set, "digest", "left").join(component, sketches.doc_id == component.id, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", F.least("of_set", "doc_id"), "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with all their columns.

    Of each group of linked documents the one with the smallest ``doc_id``
    stays. Rows that repeat a ``doc_id`` are one document and stay or go
    together. A row without ``doc_id`` stays.
    """
    gone = near_duplicates(docs, n, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(small_side(materialize(gone), MAX_SENT_IDS), "doc_id", "left_anti").select(docs.columns)


def _meetings(sketches: DataFrame, percent: int) -> DataFrame:
    """``(gram, grp, size, pos, center, near)``: groups that share a prefix n-gram,
    each with the group that has it earliest and whether the two may be alike.

    A group whose own sets differ but may be alike also meets itself, in its first
    n-gram. Different sets of equal size share all but one n-gram at most."""
    groups = sketches.where("size > 0 and doc_id is not null").groupBy("grp", "size").agg(
        F.any_value("prefix").alias("prefix"), (F.min("digest") != F.max("digest")).alias("differ"))
    tokens = groups.select("grp", "size", F.posexplode("prefix").alias("pos", "gram"), F.expr(
        f"differ and {_may_overlap(percent, 'size', '1', 'size', '1')}").alias("differ"))
    # Most n-grams stand in one group only. Narrow rows find the others first.
    shared = (tokens.groupBy("gram").agg(F.count("*").alias("groups"), F.max(F.expr("differ and pos = 0")).alias("within"))
              .where("groups > 1 or within").select("gram"))
    met = materialize(tokens.drop("differ").join(shared, "gram"))
    centers = met.groupBy("gram").agg(F.min(F.struct("pos", "size", "grp")).alias("c"))
    return met.join(centers, "gram").select(
        "gram", "grp", "size", "pos", F.col("c.grp").alias("center"),
        F.expr(_may_overlap(percent, "size", "pos", "c.size", "c.pos")).alias("near"))


def _first_pairs(members: DataFrame, meetings: DataFrame) -> DataFrame:
    """Pairs of documents to compare first: members with the first of their group,
    and groups with the center of each meeting."""
    firsts = members.groupBy("grp").agg(F.min("node").alias("first"))
    inside = members.join(firsts, "grp").select(F.col("first").alias("a"), F.col("node").alias("b"))
    across = (meetings.where("near and grp != center").select("grp", "center").distinct()
              .join(firsts.withColumnRenamed("first", "x"), "grp")
              .join(firsts.select(F.col("grp").alias("center"), F.col("first").alias("y")), "center")
              .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    return inside.unionByName(across).where("a != b").distinct()


def _remaining_pairs(members: DataFrame, meetings: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in different components that size and position allow.

    Texts with a common passage meet in many n-grams. They are paired in the first of
    each run of open meetings that both go through one after the other: if size and
    position rule a pair out there, they do so in the later ones."""
    nodes = (members.join(joined, members.node == joined.id, "left")
             .select("node", "grp", F.coalesce("component", "node").alias("comp")))
    held = materialize(meetings.drop("center", "near").join(nodes, "grp"))
    # What one component has of a meeting is compared by its distinct sizes and positions.
    open_ = held.groupBy("gram").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo < hi")
    held = materialize(held.join(open_, "gram", "left_semi").withColumn(
        "before", F.lag("gram", 1, _NO_GRAM).over(Window.partitionBy("node").orderBy("pos"))))
    kind = "comp", "size", "pos", "before"
    kinds = held.select("gram", *kind).distinct()
    x, y = (kinds.select("gram", *(F.col(c).alias(f"{c}_{s}") for c in kind)) for s in "xy")
    possible = x.join(y, "gram").where(
        f"comp_x < comp_y and (before_x != before_y or before_x = {_NO_GRAM}) and "
        + _may_overlap(percent, "size_x", "pos_x", "size_y", "pos_y"))
    for s in "xy":
        possible = possible.join(
            held.select("gram", F.col("node").alias(f"node_{s}"),
                        *(F.col(c).alias(f"{c}_{s}") for c in kind)),
            ["gram", *(f"{c}_{s}" for c in kind)])
    return possible.select(F.least("node_x", "node_y").alias("a"),
                           F.greatest("node_x", "node_y").alias("b")).distinct()


def _verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int, common) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``alike``: whether their whole sets overlap enough."""
    pairs = materialize(pairs)

    def of_documents(pairs, column, kind, numbers):
        """Numbers of the sets of all documents in ``pairs``. While their ids are few enough to
        send to all tasks, the texts stay where they are; else both sides are shuffled."""
        def run(batches):
            for batch in words.small_batches(batches):
                found = list(_sets(batch.column(1), n, common.value))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in found], pa.int64()),
                     pa.array([numbers(s) for s in found], kind)], names=["id", "size", column])

        ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        return materialize(docs.join(small_side(ids, MAX_SENT_IDS), "doc_id", "left_semi").mapInArrow(
            run, f"id long, size long, {column} array<{'int' if kind.value_type == pa.int32() else 'long'}>"))

    def with_both(pairs, numbers, column):
        for end in "ab":
            pairs = pairs.join(numbers.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"),
                                              F.col(column).alias(f"of_{end}")), end)
        return pairs

    def alike(shared):
        return F.max(F.expr(f"100 * {shared} >= {percent} * (size_a + size_b - {shared})"))

    # Two sets share no more than the smaller of their tallies, value by value. This rules
    # most pairs out, and only the sets of the others are ever moved.
    tallies = of_documents(pairs, "tally", pa.list_(pa.int32()), lambda s: np.bincount(
        (s & np.uint64(_TALLY - 1)).astype(np.int64), minlength=_TALLY))
    most = "aggregate(zip_with(of_a, of_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)"
    bounded = materialize(with_both(pairs, tallies, "tally").groupBy("a", "b").agg(alike(most).alias("alike")))
    left = bounded.where("alike").select("a", "b")
    grams = of_documents(left, "grams", pa.list_(pa.int64()), lambda s: s.astype(np.int64))
    exact = (with_both(left, grams, "grams").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
             .groupBy("a", "b").agg(alike("shared").alias("alike")))
    return materialize(exact.unionByName(bounded.where("not alike")))
