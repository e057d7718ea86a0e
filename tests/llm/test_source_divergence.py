"""Distances between sources and their marking terms, against a plain count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from aerolake.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, value long"


def expected(rows, least_docs, top):
    docs = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        docs[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low))
    out = []
    for lang in {lg for lg, _ in docs}:
        spread = Counter(t for (lg, _), texts in docs.items() if lg == lang for x in texts for t in set(x))
        kept = [t for t, n in spread.items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        counts = {s: Counter(t for x in texts for t in x) for (lg, s), texts in docs.items() if lg == lang}
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in counts if o != s]
            term = [(q[t] - p[s][t], t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pair, key=lambda x: (x[0], x[1].encode()))),
                                ("term", sorted(term, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(items)]
    return sorted(out)


def rows_of(seed):
    """Made-up texts with many ties, nulls, repeated rows and clashing column names."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "naïve", "Ünder", "ünder", "日本", "x", "it's", "B2B", "𝔘ni", "end."] + \
        [a + b for a in "klmnop" for b in "aeiou"]
    rows = []
    for i in range(400):
        source = rng.choice([None, "", "a", "a", "a", "b", "ß", "c"])
        text = rng.choice([None, "", " 12 "] + [" ".join(rng.choices(vocabulary[len(source or ""):], k=rng.randrange(1, 9)))
                                                for _ in range(9)])
        rows.append((i, text, rng.choice([None, "en", "en", "de"]), source, "t", 1))
    return rows + rows[:30] + [(900, "only here", "fr", "a", None, None), (901, None, "fr", "b", None, None),
                               (902, "z", "it", None, None, None)]


# Three digests for all terms make nearly all of them collide.
@pytest.mark.parametrize("digest", [xxhash.xxh64_intdigest, lambda term: xxhash.xxh64_intdigest(term) % 3])
@pytest.mark.parametrize("least_docs, top", [(12, 4), (1, 50)])
def test_matches_a_plain_count(spark, digest, least_docs, top):
    rows = rows_of(least_docs)
    got = sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least_docs, top, digest)
    assert sorted(map(tuple, got.collect())) == expected(rows, least_docs, top)


def test_parts_blocks_and_handed_on_counts_add_up(spark, monkeypatch):
    rows = rows_of(3)
    whole = expected(rows, 5, 10)
    for name, value in (("_COMPARED", 7), ("_HELD", 3), ("_BLOCK", 5), ("MAX_SENT_DIGESTS", 9)):
        monkeypatch.setattr(sd, name, value)
    texts = spark.createDataFrame(rows, SCHEMA).fillna("").select("lang", "source", "text").toArrow().to_batches(50)
    times = Counter()
    for b in sd._count_terms(iter(texts), 5, xxhash.xxh64_intdigest):
        for r in b.to_pylist():
            counts = np.frombuffer(r["counts"], np.uint32)[::2].tolist()
            times.update(dict(zip(r["terms"].decode().split("\n"), counts, strict=True)))
    assert times == Counter(t for r in rows for t in re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")))
    got = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), 5, 10)
    assert sorted(map(tuple, got.collect())) == whole


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
