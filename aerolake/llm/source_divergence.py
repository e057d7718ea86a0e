"""How far the sources of a language differ in their choice of words.

Every task counts the terms of its documents and stores them, packed by hash buckets, as
a table of partial counts. From then on only 64-bit digests of terms and their counts
move between tasks. Strings are read back for terms that are common enough to be compared,
where they are stored: the smallest and the largest string of each digest. If these
differ, terms collide, and just these are counted again by their strings. The results
get their strings last.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.plans.materialize import materialize
from aerolake.plans.workspace import work_area

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")
# Bytes of a text that are split into terms at once.
_BLOCK = 1 << 20
# Distinct terms that a task holds before it hands them on, and words counted by then at most.
_HELD, _WORDS = 400_000, 1 << 31
# Counts that are compared between all sources at once.
_COMPARED = 1_000_000
# Digests of 8 bytes each that are sent to all tasks at most.
MAX_SENT_DIGESTS = 4_000_000
# Buckets of terms, if the input has fewer parts.
_BUCKETS = 64

_PACKED = "lang string, source string, bucket int, terms binary, counts binary"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists: runs of letters and of characters beyond ASCII."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _BLOCK)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text, at, end)
        at = end


def _digests(terms: list[bytes], digest: Callable[[bytes], int]) -> np.ndarray:
    return np.fromiter(map(digest, terms), np.uint64, len(terms))


def _count_terms(batches: Iterator[pa.RecordBatch], buckets: int,
                 digest: Callable[[bytes], int]) -> Iterator[pa.RecordBatch]:
    """Terms by language, source and bucket, a line each, and beside each its occurrences
    and the documents with it."""

    def packed():
        for (lang, source), times in occurrences.items():
            terms, found = list(times), documents[lang, source]
            bucket = (_digests(terms, digest) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            counts = np.array([(times[terms[i]], found[terms[i]]) for i in order], np.uint32).reshape(-1, 2)
            ends = np.append(np.flatnonzero(np.diff(bucket[order])) + 1, len(terms)) if terms else []
            rows, a = [], 0
            for b in ends:
                rows.append((lang, source, int(bucket[order[a]]), b"\n".join([terms[i] for i in order[a:b]]),
                             counts[a:b].tobytes()))
                a = b
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["lang", "source", "bucket", "terms", "counts"])

    occurrences, documents, words = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            seen = set()
            for terms in _terms(text.as_py().lower()):
                occurrences[lang, source].update(terms)
                seen.update(terms)
                words += len(terms)
            documents[lang, source].update(seen)
        if words > _WORDS or sum(map(len, occurrences.values())) > _HELD:
            yield from packed()
            occurrences.clear()
            documents.clear()
            words = 0
    yield from packed()


def _common_digests(counted: DataFrame, least_docs: int, digest: Callable[[bytes], int]) -> DataFrame:
    """Counts by language, source and digest of those found in ``least_docs`` documents of the language."""

    def narrow(batches):
        for batch in batches:
            numbers = [np.column_stack([_digests(terms.split(b"\n"), digest), np.frombuffer(counts, np.uint64)]).tobytes()
                       for terms, counts in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(numbers, pa.binary())],
                                             names=["lang", "source", "bucket", "numbers"])

    def add_up(key, rows):
        """All counts of one bucket of a language; there is one row for each task and source."""
        packed = rows["numbers"].to_pylist()
        numbers = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, 2)
        names, source = np.unique(rows["source"].to_numpy(), return_inverse=True)
        source = np.repeat(source, [len(p) // 16 for p in packed])
        found, term = np.unique(numbers[:, 0], return_inverse=True)
        times, docs = numbers[:, 1] & np.uint64(0xFFFFFFFF), numbers[:, 1] >> np.uint64(32)

        def sums(group, values, size):
            total = np.zeros(size, np.int64)
            np.add.at(total, group, values.astype(np.int64))
            return total
        common = sums(term, docs, len(found))[term] >= least_docs
        pair, at = np.unique(term[common] * len(names) + source[common], return_inverse=True)
        term_of, first = pair // len(names), np.ones(len(pair), bool)
        first[1:] = term_of[1:] != term_of[:-1]
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(pair), pa.string()), "bucket": pa.array([key[1].as_py()] * len(pair), pa.int32()),
            "source": pa.array(names[pair % len(names)], pa.string()), "digest": found[term_of].view(np.int64),
            "times": sums(at, times[common], len(pair)), "lang_times": sums(term, times, len(found))[term_of],
            "is_first": first})

    return (counted.mapInArrow(narrow, "lang string, source string, bucket int, numbers binary")
            .groupBy("lang", "bucket")
            .applyInArrow(add_up, "lang string, bucket int, source string, digest long, times long, lang_times long, "
                                  "is_first boolean"))


def _stored_terms(counted: DataFrame, wanted: DataFrame, digest: Callable[[bytes], int], by_source: bool) -> DataFrame:
    """The stored strings of the digests ``wanted`` (``lang``, ``bucket``, ``digest``).

    Gives ``lang``, ``digest`` and ``term``, and if ``by_source`` the partial counts ``source``, ``times`` and
    ``docs``. All tasks get the wanted digests, in blocks of whole buckets if there are many.
    """
    schema = pa.schema([("lang", pa.string()), ("digest", pa.int64()), ("term", pa.binary()), ("source", pa.string()),
                        ("times", pa.int64()), ("docs", pa.int64())])

    def batch_of(rows):
        columns = list(zip(*rows)) or [()] * 6
        arrays = [pa.array(column, field.type) for column, field in zip(columns, schema)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, names=schema.names)

    def find(sent):
        def run(batches):
            held = set()
            for batch in batches:
                for lang, source, terms, counts in zip(*(column.to_pylist() for column in batch.columns)):
                    own = sent.value.get(lang)
                    if own is None:
                        continue
                    terms = terms.split(b"\n")
                    digests = _digests(terms, digest).view(np.int64)
                    near = own[np.minimum(np.searchsorted(own, digests), len(own) - 1)]
                    at = np.flatnonzero(near == digests).tolist()
                    if by_source:
                        counts = np.frombuffer(counts, np.uint32).reshape(-1, 2)
                        yield batch_of([(lang, int(digests[i]), terms[i], source, *counts[i].tolist()) for i in at])
                    else:
                        held.update((lang, int(digests[i]), terms[i], None, None, None) for i in at)
                if len(held) > _HELD:
                    yield batch_of(held)
                    held.clear()
            yield batch_of(held)
        return run

    blocks, found = 1 + wanted.count() // MAX_SENT_DIGESTS, []
    for i in range(blocks):
        own = F.col("bucket") % blocks == i
        digests = wanted.where(own).select("lang", "digest").toPandas()
        sent = counted.sparkSession.sparkContext.broadcast(
            {lang: np.sort(own.to_numpy()) for lang, own in digests.groupby("lang")["digest"]})
        found.append(counted.where(own).select("lang", "source", "terms", "counts").mapInArrow(
            find(sent), "lang string, digest long, term string, source string, times long, docs long"))
    return functools.reduce(DataFrame.unionByName, found)


def _common_terms(counted: DataFrame, least_docs: int, digest: Callable[[bytes], int]) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms found in ``least_docs`` documents of their language, and their strings.

    A term is named by ``digest``, and by its string in ``split`` if its digest
    stands for several terms; else ``split`` is empty.
    """
    by_digest = materialize(_common_digests(counted, least_docs, digest))
    names = by_digest.where("is_first").select("lang", "bucket", "digest")
    strings = materialize(_stored_terms(counted, names, digest, by_source=False).groupBy("lang", "digest")
                          .agg(F.min("term").alias("term"), F.max("term").alias("other")))
    collided = materialize(names.join(strings.where("term != other"), ["lang", "digest"], "left_semi"))
    whole = Window.partitionBy("lang", "digest", "term")
    again = (_stored_terms(counted, collided, digest, by_source=True)
             .groupBy("lang", "source", "digest", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
             .withColumn("lang_docs", F.sum("docs").over(whole)).where(F.col("lang_docs") >= least_docs)
             .select("lang", "source", "digest", F.col("term").alias("split"), "times",
                     F.sum("times").over(whole).alias("lang_times"),
                     (F.col("source") == F.min("source").over(whole)).alias("is_first")))
    counts = by_digest.join(collided, ["lang", "digest"], "left_anti").drop("bucket").withColumn("split", F.lit(""))
    return materialize(counts.unionByName(again)), strings.drop("other")


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources over the terms of one part of a language.

    Rows without ``is_term`` give each source's share for terms that it lacks.
    """
    lang, part = rows["lang"].iloc[0], rows["part"].iloc[0]
    absent = rows[~rows["is_term"]].sort_values("source")
    rows = rows[rows["is_term"]]
    names, default = absent["source"].to_numpy(), absent["share"].to_numpy()
    column = pd.Index(names).get_indexer(rows["source"])
    term = rows.groupby(["digest", "split"]).ngroup().to_numpy()
    order = np.argsort(term, kind="stable")
    term, column, share = term[order], column[order], rows["share"].to_numpy()[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    step = max(1, _COMPARED // len(names))
    for first in range(0, int(term[-1]) + 1 if len(term) else 0, step):
        a, b = np.searchsorted(term, [first, first + step])
        shares = np.tile(default, (int(term[b - 1]) - first + 1, 1))
        shares[term[a:b] - first, column[a:b]] = share[a:b]
        for i in range(len(names)):
            sums[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": lang, "part": part, "source": names[one], "item": names[other],
                         "value": sums[one, other]})


def _share(times: str, total: str) -> Column:
    """A term's share of a total in billionths, smoothed by 5 for each term, and at least 1.

    Decimals keep it exact, however large the counts are."""
    return F.expr(f"1 + (1000000000BD * ({times} + 5)) div ({total} + 5 * n_terms)")


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50,
                      digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has ``lang``, ``source`` and ``text``; a null counts as empty text.
    Terms are runs of ASCII letters, lower-cased, and of characters beyond ASCII. A
    language compares the terms in at least ``least_docs`` of its documents. A
    term's share in a source is ``1 + floor(10^9 (count + 5) / (all + 5 terms))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. For part
    ``pair``, ``item`` is each other source of the language, and ``value`` the sum of the
    differences of shares over all terms; it is 0 if there are none. For part ``term``, ``item`` is one of
    the ``top`` terms whose share in the source exceeds most that in the whole language.
    Ranks count from 1 within a part; equal values are ranked by item. Repeated rows count each. Other
    columns are ignored. A source without any text or term is compared like the others.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    path, buckets = work_area(spark, "term_counts"), max(_BUCKETS, docs.rdd.getNumPartitions())
    docs.mapInArrow(lambda batches: _count_terms(batches, buckets, digest), _PACKED).write.parquet(path)
    counts, strings = _common_terms(spark.read.parquet(path), least_docs, digest)

    of_lang = counts.groupBy("lang").agg(F.count_if("is_first").alias("n_terms"), F.sum("times").alias("lang_total"))
    of_source = counts.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = materialize(docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left")
                          .join(of_lang, "lang", "left").fillna(0))
    shares = (counts.join(sources, ["lang", "source"])
              .withColumn("share", _share("times", "total"))
              .withColumn("lang_share", _share("lang_times", "lang_total")))

    # Languages with many terms are compared in parts, which add up.
    parts = 1 + counts.count() // _COMPARED
    columns = ["lang", "source", "digest", "split", "share", "part", "is_term"]
    absent = (sources.withColumn("share", F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(F.lit(0)))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
              .select("lang", "source", F.lit(0).cast("long").alias("digest"), F.lit("").alias("split"), "share",
                      "part", F.lit(False).alias("is_term")))
    present = (shares.withColumn("part", F.pmod("digest", F.lit(parts)).cast("int"))
               .withColumn("is_term", F.lit(True)).select(columns))
    pairs = (present.unionByName(absent).groupBy("lang", "part")
             .applyInPandas(_distances, "lang string, part int, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    # All terms as good as the last of the top ones need their strings, which rank equal values.
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    marked = (shares.withColumn("value", F.col("share") - F.col("lang_share")).where("value > 0")
              .withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
              .join(strings, ["lang", "digest"])
              .select("lang", "source", F.when(F.col("split") != "", F.col("split")).otherwise(F.col("term")).alias("item"),
                      "value", F.lit("term").alias("part")))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.unionByName(marked).withColumn("rank", place)
            .where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
