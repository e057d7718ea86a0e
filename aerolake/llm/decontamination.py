"""Finding benchmark text in a corpus with suffix arrays, and removing it.

The corpus is indexed shard by shard: the words of a shard of documents get a
suffix array, and every suffix of every benchmark item is searched in it by
binary search, one word deeper at a time. Hits that continue each other are
joined to the longest verbatim matches. A shard is a few megabytes of text, so
its index is built, searched and dropped inside one task, and documents are
never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm import words
from aerolake.plans.materialize import materialize

# Benchmark text sent to all tasks at a time. A larger benchmark takes several passes.
BLOCK_BYTES = 64 << 20

_MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())])
_MATCHES = "array<struct<item_id: long, start: long, item_start: long, length: long>>"


class Items(NamedTuple):
    """Benchmark items as one sequence of word hashes."""

    words: np.ndarray
    item: np.ndarray  # index of each word's item
    begin: np.ndarray  # where each item begins
    window: np.ndarray  # words of each item that must match in a row
    ids: pa.Array


def read_items(ids: pa.Array, texts: pa.Array, window: int) -> Items:
    hashes, counts = words.word_hashes(texts, words.WORD_CHARACTERS)
    return Items(hashes, np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts,
                 np.minimum(counts, window), ids)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``tokens`` in the order of the tokens that follow from there.

    At least the first ``depth`` tokens of a suffix count. Each step doubles
    the length by which suffixes are ordered and sorts only those still tied.
    """
    n = len(tokens)
    order = np.argsort(tokens)
    # A suffix's rank is the place of the first one that begins alike, from 1. Past the end it is 0.
    rank = np.zeros(n + 1, np.int64)
    places, key, length = np.arange(n), tokens[order], 1
    while len(places):
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(begin, len(places)))
        rank[order[places]] = np.repeat(places[begin], size) + 1
        if length >= depth:
            break
        places = places[np.repeat(size > 1, size)]
        at = order[places]
        key = rank[at] * (n + 1) + rank[np.minimum(at + length, n)]
        by = np.argsort(key)
        order[places], key, length = at[by], key[by], 2 * length
    return order


def _first_place(tokens, order, depth, lo, hi, wanted, after):
    """Binary search in the ranges ``lo`` to ``hi`` of ``order``, all at once, for the first
    suffix whose token at ``depth`` is not below (``after``: is above) the wanted one."""
    lo, hi = lo.copy(), hi.copy()
    while (some := lo < hi).any():
        mid = (lo + hi) // 2
        found = tokens[np.minimum(order[np.minimum(mid, len(order) - 1)] + depth, len(tokens) - 1)]
        below = found <= wanted if after else found < wanted
        lo, hi = np.where(some & below, mid + 1, lo), np.where(some & ~below, mid, hi)
    return lo


def longest_matches(tokens: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All longest runs of words that ``tokens`` and an item share, from the item's window on.

    Returns where each starts in ``tokens`` and in ``items.words``, and its length.
    """
    window = items.window[items.item]
    ends = (items.begin + np.bincount(items.item, minlength=len(items.begin)))[items.item]
    suffix = np.flatnonzero(np.arange(len(items.words)) + window <= ends)
    none = np.zeros(0, np.int64)
    if not len(tokens) or not len(suffix):
        return none, none, none
    order = suffix_array(tokens, int(window.max()))
    lo, hi = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    starts, suffixes, depth = [none], [none], 0
    while len(suffix):
        wanted = items.words[suffix + depth]
        lo, hi = (_first_place(tokens, order, depth, lo, hi, wanted, after) for after in (False, True))
        depth += 1
        full = window[suffix] == depth
        size = (hi - lo)[full]
        starts.append(order[np.repeat(lo[full] - (np.cumsum(size) - size), size) + np.arange(size.sum())])
        suffixes.append(np.repeat(suffix[full], size))
        suffix, lo, hi = (v[~full & (lo < hi)] for v in (suffix, lo, hi))
    start, at = np.concatenate(starts), np.concatenate(suffixes)
    by = np.lexsort((start, start - at))
    start, at = start[by], at[by]
    # Windows one word further in both texts continue the match.
    new = np.append(True, (np.diff(start) != 1) | (np.diff(at) != 1) | (np.diff(items.item[at]) != 0))[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    return start[first], at[first], start[last] - start[first] + window[at[first]]


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, carry=("doc_id",)) -> DataFrame:
    """Where text of ``benchmark`` (``item_id``, ``text``) stands in ``docs`` (``text``).

    Words are runs of ASCII digits and letters, lower-cased, and of all
    characters beyond ASCII. ``window`` words in a row make a match; an item
    of fewer words must match as a whole. A null text, or one without words,
    matches nothing. Items that repeat an id count as one in later counts;
    an item without an id is searched like any other.

    One row per row of ``docs``: ``row`` (a struct of the columns ``carry``),
    ``n_words``, ``n_hit`` (words inside any match) and ``matches``, the
    longest verbatim matches: ``item_id``, ``start``, ``item_start`` and
    ``length`` in words.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.struct(*carry).alias("row"), "text")
    schema = T.StructType([*docs.schema.fields,
                           *T.StructType.fromDDL(f"n_words long, n_hit long, matches {_MATCHES}").fields])
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // BLOCK_BYTES
    found = docs.withColumn("matches", F.lit(None).cast(_MATCHES))
    for k in range(passes):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        items = sc.broadcast(read_items(block["item_id"].combine_chunks(), block["text"].combine_chunks(), window))
        found = found.select("row", "text", "matches").mapInArrow(_searcher(items), schema)
        if passes > 1:
            found = materialize(found)
    return found.drop("text")


def _searcher(items):
    def search(batches):
        for batch in words.small_batches(batches):
            hashes, counts = words.word_hashes(batch.column(1), words.WORD_CHARACTERS)
            # A text's words are followed by a number of its own, so that no match leaves the text.
            tokens = np.insert(hashes, np.cumsum(counts), np.arange(len(counts), dtype=np.uint64))
            begin = np.cumsum(counts + 1) - (counts + 1)
            start, at, length = longest_matches(tokens, items.value)
            text = np.searchsorted(begin, start, side="right") - 1
            item = items.value.item[at]
            rows = [start - begin[text], at - items.value.begin[item], length]
            ids = items.value.ids.take(pa.array(item))
            if (earlier := batch.column(2)).null_count < len(earlier):  # matches of earlier passes
                text = np.concatenate([text, earlier.value_parent_indices().to_numpy()])
                flat = earlier.flatten()
                rows = [np.concatenate([r, flat.field(i + 1).to_numpy()]) for i, r in enumerate(rows)]
                ids = pa.concat_arrays([ids, flat.field(0)])
            by = np.lexsort((rows[1], rows[0], text))
            text, rows = text[by], [r[by] for r in rows]
            covered = np.zeros(len(tokens) + 1, np.int64)
            np.add.at(covered, begin[text] + rows[0], 1)
            np.add.at(covered, begin[text] + rows[0] + rows[2], -1)
            before = np.append(0, np.cumsum(np.cumsum(covered) > 0))
            matches = pa.StructArray.from_arrays([ids.take(pa.array(by)), *map(pa.array, rows)], fields=list(_MATCH))
            offsets = pa.array(np.searchsorted(text, np.arange(len(counts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), pa.array(before[begin + counts] - before[begin]),
                 pa.ListArray.from_arrays(offsets, matches)], names=["row", "text", "n_words", "n_hit", "matches"])

    return search


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the matched ids, sorted as text and joined by commas), ``contaminated``,
    ``longest_match`` in words and ``matches``."""
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    return (find_items(docs, benchmark, window).withColumn("items", F.array_compact(items))
            .select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"), "matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no text of ``benchmark``, with all their columns."""
    return find_items(docs, benchmark, window, carry=docs.columns).where("n_hit = 0").select("row.*")
