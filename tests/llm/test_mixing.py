"""Targets of sources, and the words that the mix takes."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm import mixing
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_out(sizes, weights, share, most):
    """Targets by repeated sharing: full sources drop out, the others share the rest again."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest = {}, share * sum(sizes.values())
    while len(target) < len(sizes):
        level = rest / sum(w for s, w in weight.items() if s not in target)
        full = [s for s in sizes if s not in target and most * sizes[s] < level * weight[s]]
        if not full:
            return target | {s: level * weight[s] for s in sizes if s not in target}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, None: 70, "Z": 0, "é": 500}, {"a": 5}, {None: 3, "b": 3}, {"a": 0, "b": 0},
    {f"s{i}": (i * 37) ** 2 % 1009 for i in range(40)}])
@pytest.mark.parametrize("share, most", [(1.5, 2), (0.4, 1), (3, 2)])
def test_targets_equal_repeated_sharing(spark, sizes, share, most):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (3, 1, 2), share, most).collect()}
    assert got == pytest.approx(shared_out(sizes, (3, 1, 2), share, most))


def test_each_source_meets_its_budget_and_runs_agree(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    taken, partly = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        partly[r.source] += 0 < r.part < r.size
    assert all(taken[r.source] == int(r.target) for r in rows)
    assert max(partly.values()) <= 1
    again = mixing.mix_sources(docs.repartition(7), range_bits=3).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)


def test_odd_rows(odd_docs, repeated_ids, no_docs):
    odd = odd_docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, "s")).withColumn("range", F.lit("x"))
    rows = {r.doc_id: r for r in mixing.mix_sources(odd).collect()}
    assert {i: r["size"] for i, r in rows.items()} == {
        i: len(WORD.findall(t or "")) for i, t in enumerate(ODD_TEXTS)}
    repeated = mixing.mix_sources(repeated_ids.withColumn("source", F.lit(None).cast("string"))).collect()
    assert len(repeated) == 6 and sum(r.taken for r in repeated) == int(1.5 * 10)
    assert mixing.mix_sources(no_docs.withColumn("source", F.lit("s"))).collect() == []


def test_mixed_texts_have_the_words_taken(spark):
    docs = spark.createDataFrame(
        [(i, " " * (i % 2) + "w \n\t" * i + f"last{i}", "ab"[i % 2]) for i in range(40)] + [(99, None, "a")],
        "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, weights=(5, 1), share=1.2)
    out = mixing.mixed_documents(docs, mix).collect()
    words, texts = defaultdict(int), {r.doc_id: r.text for r in docs.collect()}
    for r in out:
        words[r.doc_id] += len(WORD.findall(r.text))
        assert r.text in texts[r.doc_id]
    assert words == {r.doc_id: r.taken for r in mix.collect() if r.taken}
    assert len({(r.doc_id, r.epoch) for r in out}) == len(out)
