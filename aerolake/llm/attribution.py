"""Counting the tokens of each section of a document.

Encoding sections one by one gives other tokens than encoding the document.
So each document is encoded once as a whole, and the tokens' character spans
are joined to the sections' intervals. The counts of a document's sections
add up to its tokens exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm import words
from aerolake.llm.encoding import worker_encoder

SECTIONS = "doc_id long, section int, start int, chars int, n_tokens long, crossing long"


def line_starts(text: str) -> list[int]:
    """First characters of the lines of ``text``; a line keeps its line end."""
    out, at = [0], text.find("\n") + 1
    while at and at < len(text):
        out.append(at)
        at = text.find("\n", at) + 1
    return out


def section_tokens(docs: DataFrame, tokenizer_json: str, starts=line_starts) -> DataFrame:
    """Tokens of every section of every row of ``docs`` (``doc_id``, ``text``).

    ``starts`` gives the first characters of a text's sections, the first of
    them 0; by default every line is a section. A token that crosses from one
    section into the next counts for the one where its first character
    stands; white space that the tokenizer leaves out of a token's span is
    not part of it. ``crossing`` tells how many such tokens a section has.

    One row per section: ``doc_id``, ``section`` from 0, ``start`` and
    ``chars`` in characters, ``n_tokens``, ``crossing``. A null or empty text
    is one empty section. Rows that repeat a ``doc_id``, or lack one, are
    counted each for itself. Other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches):
        encoder = worker_encoder(tokenizer.value, spans=True)
        for batch in words.small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            _, tokens, first, last = encoder.encode_with_spans(texts)
            sections = [starts(t) for t in texts]
            n = np.array([len(s) for s in sections], np.int64)
            length = np.array([len(t) for t in texts], np.int64)
            # All texts end to end: one sorted list of section starts for the whole batch.
            base = np.cumsum(length + 1) - (length + 1)
            begin = np.concatenate([np.array(s, np.int64) for s in sections]) + np.repeat(base, n)
            end = np.append(begin[1:], base[-1] + length[-1])
            lasts = np.cumsum(n) - 1
            end[lasts] = base + length
            shift = np.repeat(base, tokens)
            of = np.searchsorted(begin, first + shift, side="right") - 1
            crosses = last + shift > end[of]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(texts)), n))),
                pa.array(np.arange(len(begin)) - np.repeat(np.cumsum(n) - n, n), pa.int32()),
                pa.array(begin - np.repeat(base, n), pa.int32()),
                pa.array(end - begin, pa.int32()),
                pa.array(np.bincount(of, minlength=len(begin)), pa.int64()),
                pa.array(np.bincount(of[crosses], minlength=len(begin)), pa.int64()),
            ], names=["doc_id", "section", "start", "chars", "n_tokens", "crossing"])

    return docs.select("doc_id", "text").mapInArrow(count, SECTIONS)
