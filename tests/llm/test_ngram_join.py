"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from aerolake.llm import ngram_join


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def made_up():
    """Chains of edited copies around the threshold, passages that many texts share, exact copies."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([1, 2, 3, 12, 60, 150, 400]))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
    texts += texts[::9] + [texts[3].upper().replace(" ", "\n\t"), None, "", "  ", None, "one", "ONE", "one two", "one  two"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_classes_equal_all_pairs(spark, made_up, n, percent):
    docs = spark.createDataFrame(made_up, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, n, percent).collect()}
    assert got == brute_force(made_up, n, percent)


def test_copies_that_only_meet_each_other_are_linked(spark, monkeypatch):
    """Without a list of common n-grams, copies often have the same prefix, which no other text shares."""
    monkeypatch.setattr(ngram_join, "_common_ngrams", lambda docs, n: np.zeros(0, np.uint64))
    rng, texts = random.Random(11), []
    for family in range(300):  # made-up words
        words = [f"w{family}x{i}" for i in range(rng.randrange(60, 101))]
        for edits in 2, 0, 1:  # too many between the first copy and the others, but not between those
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    expected = {}
    for at in range(0, len(texts), 3):
        expected |= brute_force([(i, texts[i]) for i in range(at, at + 3)], 3, 90)
    assert got == expected


def test_odd_rows_have_a_class(odd_docs, repeated_ids, no_docs):
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(odd_docs).collect()}
    assert got == {i: 10 if i == 11 else i for i in range(odd_docs.count())}
    rows = ngram_join.near_duplicates(repeated_ids).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 2)]
    assert ngram_join.near_duplicates(no_docs).count() == 0
    assert ngram_join.keep_one_of_each(odd_docs).count() == odd_docs.count() - 1
