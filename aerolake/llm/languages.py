"""Language identification as inference of a mixture of languages.

Every word of a text is taken to come from one of the known languages, with
the likelihood that its letter n-grams have there. Expectation-maximisation
finds the share of each language in a text. Languages are then taken out of
the mixture as long as a penalised likelihood favours the smaller set.

The n-gram counts of a language come from all labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm import words

UNKNOWN = "und"
# n-grams of three bytes are counted by a hash of so many values.
GRAMS = 1 << 16
# The model is sent to all tasks; labels of more kinds than this are no languages.
MAX_LANGUAGES = 500
# Steps of the first fit, and of each fit to a smaller set of languages.
STEPS, STEPS_LESS = 12, 5

# Letters: a to z, and all bytes of characters beyond ASCII.
_LETTERS = np.where((words.LOWER >= 97) & (words.LOWER < 123) | (words.LOWER > 127), words.LOWER, 0).astype(np.uint16)


class LanguageModel(NamedTuple):
    names: list[str]
    scores: np.ndarray  # log probability of each n-gram, by language


class Letters(NamedTuple):
    """The n-grams around every letter of some texts, and where words and texts begin."""

    grams: np.ndarray
    words: np.ndarray  # first letter of each word, as an index of ``grams``
    text: np.ndarray  # text of each word


def letters_of(column: pa.Array) -> Letters:
    data, texts = words.text_bytes(column)
    here = _LETTERS[data]
    # Accented Latin capitals: their second byte is 32 below that of the small letter.
    here[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] += 32
    before, after = np.append(np.uint16(0), here[:-1]), np.append(here[1:], np.uint16(0))
    edges = texts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before[edges] = 0
    after[edges - 1] = 0
    at = np.flatnonzero(here)
    grams = before[at] * np.uint16(40_503) + here[at] * np.uint16(9_973) + after[at] * np.uint16(257)
    first = np.flatnonzero(before[at] == 0)
    return Letters(grams, first, np.searchsorted(texts, at[first], side="right") - 1)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (``text``, ``lang``), from all its rows.

    Rows without text or label teach nothing.
    """

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in words.small_batches(batches, 0, 1 << 20):
            found, lang = letters_of(batch.column(0)), batch.column(1).dictionary_encode()
            labels = lang.indices.to_numpy()[found.text]
            label = np.repeat(labels, np.diff(np.append(found.words, len(found.grams))))
            for i, name in enumerate(lang.dictionary.to_pylist()):
                counts.setdefault(name, np.zeros(GRAMS, np.int64))
                counts[name] += np.bincount(found.grams[label == i], minlength=GRAMS)
        for name, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(n[some])],
                                             names=["lang", "gram", "n"])

    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    n_languages = usable.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different labels in column lang")
    table = usable.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    lang = table["lang"].combine_chunks().to_numpy(zero_copy_only=False)
    names = sorted(set(lang))
    counts = np.full((len(names), GRAMS), 0.5)
    counts[np.searchsorted(names, lang) if names else [], table["gram"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _fit(share, likelihood, text, n_words, steps):
    """Shares of the languages in each text after some steps, and the log likelihood they give."""
    for step in range(steps + 1):
        joint = likelihood * share[text]
        total = joint.sum(axis=1)
        if step == steps:
            return share, np.bincount(text, np.log(total), len(share))
        joint /= total[:, None]
        share = np.stack([np.bincount(text, joint[:, k], len(share)) for k in range(share.shape[1])], axis=1)
        share = share / n_words[:, None]


def mixtures(found: Letters, n_texts: int, model: LanguageModel, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Share of every language in every text: with all languages in the mixture, and
    with the set that the penalised likelihood selects.

    A language more must raise the log likelihood by ``penalty`` times half
    the logarithm of the number of words, the Bayesian information criterion.
    """
    score = np.stack([np.add.reduceat(s[found.grams], found.words) if len(found.words) else np.zeros(0)
                      for s in model.scores], axis=1)
    likelihood = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))
    n_words = np.maximum(np.bincount(found.text, minlength=n_texts), 1)
    cost = penalty / 2 * np.log(n_words + 1)
    languages = len(model.names)
    everything, fit = _fit(np.full((n_texts, languages), 1 / languages), likelihood, found.text, n_words, STEPS)
    selected = everything.copy()
    for _ in range(languages - 1):
        held = selected > 0
        least = np.where(held, selected, 2).argmin(axis=1)
        less = selected.copy()
        less[np.arange(n_texts), least] = 0
        rest = less.sum(axis=1)
        open_ = (held.sum(axis=1) > 1) & (rest > 0)
        if not open_.any():
            break
        less = np.where(open_[:, None], less / np.where(rest > 0, rest, 1)[:, None], selected)
        less, new_fit = _fit(less, likelihood, found.text, n_words, STEPS_LESS)
        better = open_ & (new_fit + cost >= fit)
        if not better.any():
            break
        selected[better], fit[better] = less[better], new_fit[better]
    return everything, selected


def identify(docs: DataFrame, model: LanguageModel, carry=("doc_id",)) -> DataFrame:
    """The language of every whole text of ``docs`` (``text``).

    One row per row of ``docs``: ``row`` (a struct of the columns ``carry``),
    ``lang_pred``, the language with the largest share in the selected
    mixture, ``score``, its share of the words before the selection, from 0 to
    1, and ``mixture``, the selected languages and their shares. A null text,
    one without letters, and every text if the model knows no language, is
    ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    docs = docs.select(F.struct(*carry).alias("row"), "text")
    schema = T.StructType([docs.schema["row"], *T.StructType.fromDDL(
        "lang_pred string, score double, mixture map<string, double>").fields])

    def predict(batches):
        model = LanguageModel(*sent.value)
        for batch in words.small_batches(batches, most=(4 << 20) // max(4, len(model.names))):
            found, n = letters_of(batch.column(1)), batch.num_rows
            known = np.zeros(n, bool)
            if model.names:
                everything, selected = mixtures(found, n, model)
                known[found.text] = True
            for i in np.flatnonzero(known):  # symbols beyond ASCII are not letters
                known[i] = any(map(str.isalpha, batch.column(1)[int(i)].as_py()))
            best = selected.argmax(axis=1) if model.names else np.zeros(n, np.int64)
            names = [model.names[b] if k else UNKNOWN for b, k in zip(best, known)]
            score = np.where(known, everything[np.arange(n), best], 0) if model.names else np.zeros(n)
            shares = [[(model.names[k], float(s[k])) for k in np.flatnonzero(s)] if ok else []
                      for s, ok in zip(selected, known)] if model.names else [[]] * n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(np.clip(score, 0, 1)),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))], names=["row", "lang_pred", "score", "mixture"])

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fixed quarter, by its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that are not held out, and predict all.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``mixture``.
    """
    model = learn_languages(docs.where(~held_out()))
    return identify(docs, model).select("row.doc_id", held_out("row.doc_id").alias("held_out"),
                                        "lang_pred", "score", "mixture")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all their columns."""
    model = learn_languages(docs.where(~held_out()))
    if not model.names:  # without any label no text can be told from another
        return docs
    return identify(docs, model, carry=docs.columns).where(F.col("lang_pred") != UNKNOWN).select("row.*")
