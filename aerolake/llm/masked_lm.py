"""Scoring texts by a masked language model: how well both sides predict each word.

A small window network predicts every word from two words before and two
after it. The sum of these log probabilities over a text is its masked
pseudo-likelihood. Garbled and unusual texts have a low one per word.

The vocabulary holds every word of all texts with its count, and grows with them.
Frequent words have a number each. Rare ones, which teach too little for weights of
their own, share a number with words as rare, and their counts divide its
probability. A word that no text had is an entry of its own, rarer than all others.

The network predicts one digit of a number after the other, each given those
before it, so a prediction costs a few small softmaxes instead of one over all
words. More numbers have more digits.

Every task trains on the texts it reads, beginning with the same weights. The
tasks' weights are averaged and sent out again for the next round. Each round
learns from other texts, and all rounds together from every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words

BASE = 8
WIDTH = 8
OFFSETS = (-2, -1, 1, 2)
REACH = 2
ROUNDS = 2
# Words found so many times have a number of their own; so many rarer ones share one.
OFTEN, SHARING = 200, 256
# Times that a word of no text counts as found. There are far more such words than rare ones.
UNSEEN = 0.01
# Words of one training step or one pass of scoring.
STEP = 8192
RATE = 0.1
_BLOCK = 1 << 14  # weights in one row on their way to the average
_NEVER = -30  # score of digits that lead to no number


class Vocabulary(NamedTuple):
    """All known words by their hashes. The last entry stands for every other word."""

    hashes: np.ndarray
    numbers: np.ndarray
    shares: np.ndarray  # log probability of each word among those of its number
    size: int  # numbers in use; the next one is padding before, between and after texts

    @classmethod
    def of_counts(cls, hashes: np.ndarray, times: np.ndarray) -> Vocabulary:
        order = np.lexsort((hashes, -times))
        often = int((times >= OFTEN).sum())
        rare = len(hashes) - often + 1
        shared, rank = -(-rare // SHARING), np.arange(len(hashes) + 1)
        numbers = np.where(rank < often, rank, often + (rank - often) * shared // rare)
        times = np.append(times[order], UNSEEN)
        shares = np.log(times / np.bincount(numbers, times)[numbers])
        by_hash = np.append(np.argsort(hashes[order]), len(hashes))
        return cls(np.append(np.sort(hashes), np.uint64(2 ** 64 - 1)), numbers[by_hash].astype(np.int32),
                   shares[by_hash].astype(np.float32), often + shared)

    def sequence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all words, with padding before, between and after the texts, the
        words' shares of their numbers, and the words per text."""
        hashes, counts = words.word_hashes(texts, words.NOT_SPACE)
        # Each different word is looked up once, and in order, which keeps a search in a large vocabulary fast.
        found, word = np.unique(hashes, return_inverse=True)
        entry = np.searchsorted(self.hashes, found)
        entry[self.hashes[entry] != found] = len(self.hashes) - 1
        at = np.arange(len(hashes)) + REACH * (1 + np.repeat(np.arange(len(counts)), counts))
        x = np.full(len(hashes) + REACH * (len(counts) + 1), self.size, np.int32)
        shares = np.zeros(len(x), np.float32)
        x[at], shares[at] = self.numbers[entry][word], self.shares[entry][word]
        return x, shares, counts


def count_words(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all texts of ``docs`` (``text``)."""

    def count(batches):
        for batch in words.small_batches(batches, 0):
            found, times = np.unique(words.word_hashes(batch.column(0), words.NOT_SPACE)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "times"])

    table = (docs.select("text").mapInArrow(count, "word long, times long")
             .groupBy("word").agg(F.sum("times").alias("times")).toArrow())
    return Vocabulary.of_counts(table["word"].to_numpy().view(np.uint64), table["times"].to_numpy())


class WindowNetwork:
    """Predicts the numbers of words, all below ``size``, from their neighbours. Its
    weights are one flat array.

    All arrays have a column per word, which keeps sums over a digit's values fast. A column
    of weights lies in one place in memory, since a step reads and changes few of many.
    """

    def __init__(self, weights: np.ndarray, size: int):
        self.weights, self.size, self.parts, at = weights, size, {}, 0
        shapes = self.shapes(size)
        self.digits = len(shapes) - 3
        for name, shape in shapes.items():
            n = int(np.prod(shape))
            self.parts[name] = weights[at:at + n].reshape(shape[::-1]).T
            at += n

    @staticmethod
    def shapes(size: int) -> dict[str, tuple[int, int]]:
        digits = 1
        while BASE ** digits < size:
            digits += 1
        return {"context": (len(OFFSETS) * WIDTH, size + 1), "hidden": (WIDTH, 1), "digits": (digits * BASE, WIDTH)} | {
            f"after_{k}": (BASE, size // BASE ** (digits - k) + 1) for k in range(digits)}

    @classmethod
    def new(cls, size: int, seed: int = 20260303) -> WindowNetwork:
        n = sum(int(np.prod(s)) for s in cls.shapes(size).values())
        network, random = cls(np.zeros(n, np.float32), size), np.random.default_rng(seed)
        for part in network.parts.values():
            part[:] = 0.1 * random.standard_normal(part.shape)
        for k in range(network.digits):
            after = network.parts[f"after_{k}"]
            leads_to = np.arange(after.shape[1]) * BASE + np.arange(BASE)[:, None]
            after[leads_to * BASE ** (network.digits - 1 - k) >= size] = _NEVER
        return network

    def _forward(self, x: np.ndarray):
        """Hidden values, and log probability of every value of every digit, for the words
        of ``x`` without ``REACH`` at either end."""
        p, n = self.parts, len(x) - 2 * REACH
        z, around = np.repeat(p["hidden"].T, n, axis=0), p["context"].T.take(x, axis=0)
        for k, o in enumerate(OFFSETS):
            z += around[REACH + o:REACH + o + n, k * WIDTH:(k + 1) * WIDTH]
        h = np.tanh(np.ascontiguousarray(z.T))
        out = (p["digits"] @ h).reshape(self.digits, BASE, n)
        for k in range(self.digits):
            out[k] += p[f"after_{k}"].T.take(x[REACH:REACH + n] // BASE ** (self.digits - k), axis=0).T
        out -= out.max(axis=1, keepdims=True)
        out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
        return h, out

    def _digits(self, x: np.ndarray) -> list[np.ndarray]:
        return [x // BASE ** (self.digits - 1 - k) % BASE for k in range(self.digits)]

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        """Of every number of ``x`` but the first and last ``REACH``, given its neighbours; 0 for padding."""
        here = x[REACH:len(x) - REACH]
        out = self._forward(x)[1]
        return np.where(here == self.size, 0,
                        sum(out[k, v, np.arange(len(here))] for k, v in enumerate(self._digits(here))))

    def gradient(self, x: np.ndarray) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Gradient of the mean negative log probability: columns of each part, and their values.

        All other columns have none, so a step costs no more with a larger vocabulary."""
        here, n = x[REACH:len(x) - REACH], len(x) - 2 * REACH
        h, d = self._forward(x)
        np.exp(d, out=d)
        for k, v in enumerate(self._digits(here)):
            d[k, v, np.arange(n)] -= 1
        d = d.reshape(self.digits * BASE, n)
        d *= (here != self.size) / np.float32(max((here != self.size).sum(), 1))
        d_z = (self.parts["digits"].T @ d) * (1 - h * h)
        every = slice(None)
        g = {"digits": (every, d @ h.T), "hidden": (every, d_z.sum(axis=1, keepdims=True))}
        used, column = np.unique(x, return_inverse=True)
        for k in range(self.digits):
            leading = used // BASE ** (self.digits - k)  # in order, as ``used`` is
            first = np.append(True, leading[1:] != leading[:-1])
            group = (np.cumsum(first) - 1)[column[REACH:REACH + n]]
            g[f"after_{k}"] = leading[first], np.stack([np.bincount(group, d[k * BASE + v], first.sum()) for v in range(BASE)])
        g["context"] = used, np.stack([np.bincount(column[REACH + o:REACH + o + n], d_z[w], len(used))
                                       for o in OFFSETS for w in range(WIDTH)])
        return g


def _steps(x: np.ndarray) -> Iterator[np.ndarray]:
    """``x`` in parts that overlap by the neighbours at their ends."""
    for at in range(REACH, len(x) - REACH, STEP):
        yield x[at - REACH:at + STEP + REACH]


def train(docs: DataFrame, rounds: int = ROUNDS) -> tuple[Vocabulary, WindowNetwork]:
    """The vocabulary of ``docs`` (``text``), and a network trained once on every text."""
    sc, vocabulary = docs.sparkSession.sparkContext, count_words(docs)
    network, known = WindowNetwork.new(vocabulary.size), sc.broadcast(tuple(vocabulary))
    texts = docs.where("text is not null").select("text")
    for k in range(rounds):
        sent = sc.broadcast(network.weights)

        def learn(batches, sent=sent):
            vocabulary, seen = Vocabulary(*known.value), 0
            own = WindowNetwork(sent.value.copy(), vocabulary.size)
            squares = WindowNetwork(np.full(len(sent.value), 1e-6, np.float32), vocabulary.size)
            for batch in words.small_batches(batches, 0):
                x, _, counts = vocabulary.sequence(batch.column(0))
                for part in _steps(x):
                    for name, (columns, step) in own.gradient(part).items():
                        step, sums = step.T, squares.parts[name].T
                        sums[columns] += step * step
                        own.parts[name].T[columns] -= RATE * step / np.sqrt(sums[columns])
                seen += int(counts.sum())
            if seen:
                blocks = [own.weights[a:a + _BLOCK].tobytes() for a in range(0, len(own.weights), _BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary()),
                                                  pa.array([seen] * len(blocks))], names=["block", "weights", "seen"])

        # Every task sends all weights, so there are no more tasks than keep the cores busy.
        learned = (texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).coalesce(2 * sc.defaultParallelism)
                   .mapInArrow(learn, "block int, weights binary, seen long")
                   .groupBy("block").applyInArrow(_average, "block int, weights binary").toArrow().sort_by("block"))
        if len(learned):
            network = WindowNetwork(np.frombuffer(b"".join(learned["weights"].to_pylist()), np.float32).copy(),
                                    vocabulary.size)
    return vocabulary, network


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of one block of weights over all tasks, by the words that each has seen."""
    total, seen, block = 0.0, 0, None
    for batch in batches:
        for row in batch.to_pylist():
            block = row["block"]
            total = total + row["seen"] * np.frombuffer(row["weights"], np.float32).astype(np.float64)
            seen += row["seen"]
    yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([(total / seen).astype(np.float32).tobytes()])],
                                     names=["block", "weights"])


def score(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork) -> DataFrame:
    """Masked pseudo-likelihood of every whole text of ``docs`` (``doc_id``, ``text``).

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``log_likelihood``
    (natural logarithm, summed over the words) and ``mean_log_likelihood`` per
    word. A null text, or one without words, has no words, likelihood 0 and a
    null mean. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), network.weights))

    def rate(batches):
        vocabulary = Vocabulary(*sent.value[0])
        own = WindowNetwork(sent.value[1], vocabulary.size)
        for batch in words.small_batches(batches):
            x, shares, counts = vocabulary.sequence(batch.column(1))
            got = [own.log_probabilities(part) for part in _steps(x)]
            sums = np.append(0, np.cumsum(np.concatenate(got or [np.zeros(0)]) + shares[REACH:len(x) - REACH], dtype=np.float64))
            begin = np.cumsum(counts + REACH) - (counts + REACH)
            total = sums[begin + counts] - sums[begin]
            mean = pa.array(total / np.maximum(counts, 1), mask=counts == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(total), mean],
                                             names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    return docs.select("doc_id", "text").mapInArrow(
        rate, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on all texts of ``docs`` and score each of them."""
    return score(docs, *train(docs))
