"""Benchmark text in documents, against a search word by word."""

import hashlib
import random
import re

import numpy as np
import pytest

from aerolake.llm import decontamination


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    doc, hit, found, longest = split(text), set(), set(), 0
    for item_id, item in items:
        item = split(item)
        size = min(window, len(item))
        for s in range(len(item) - size + 1) if size else ():
            for p in range(len(doc) - size + 1):
                if doc[p:p + size] == item[s:s + size]:
                    n = size
                    while p + n < len(doc) and s + n < len(item) and doc[p + n] == item[s + n]:
                        n += 1
                    hit.update(range(p, p + n))
                    found.add(str(item_id))
                    longest = max(longest, n)
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit), longest


@pytest.fixture(scope="module")
def made_up():
    """Documents of a few words, so that matches of all lengths occur, overlap and repeat."""
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "A", "é"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((30, 12, 10, 10, 9, 0, 25, 11))]
    items += [(100, None), (101, "..."), (102, "!"), (11, "Rare, words")]
    docs = [(i, " ".join(word() for _ in range(rng.choice([0, 5, 60, 200])))) for i in range(60)]
    docs += [(60, items[0][1] + " x " + items[0][1]), (61, None), (62, "so RARE-words!"), (63, "rare"), (64, "words rare")]
    return docs, items


@pytest.mark.parametrize("block", [64 << 20, 40])
def test_matches_equal_brute_force(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs, items = made_up
    got = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: tuple(r)[1:7] for r in got.collect()}
    assert got == {doc_id: brute_force(text, items) for doc_id, text in docs}


def test_suffix_array_orders_whole_suffixes():
    rng = np.random.default_rng(1)
    for kinds in (1, 2, 50):
        tokens = rng.integers(0, kinds, 300)
        assert decontamination.suffix_array(tokens, 300).tolist() == sorted(range(300), key=lambda i: tokens[i:].tolist())


def test_removal_keeps_clean_rows_as_they_are(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "Two words"), (None, "one")], "item_id long, text string")
    kept = decontamination.remove_contaminated(odd_docs, items)
    assert kept.schema == odd_docs.schema
    lost = {r.doc_id for r in odd_docs.subtract(kept).collect()}
    assert lost == {3, 4, 5, 7}
    assert decontamination.remove_contaminated(no_docs, items).count() == 0
    assert decontamination.remove_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
