"""Near-duplicate embeddings against all pairs of cosines."""

import numpy as np
import pytest

from aerolake.llm import embedding_groups


def brute_force(ids, v, cosine=0.95):
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= cosine
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        new = np.array([min([component[i], *component[linked[i]]]) for i in range(len(ids))])
        if (new == component).all():
            return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(1), component)}
        component = new


@pytest.mark.parametrize("block", [512, 16])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block):
    """Made-up vectors: chains of near copies, exact and scaled copies, and single ones."""
    monkeypatch.setattr(embedding_groups, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((300, 32))
    near = centres[:40].repeat(5, 0) + 0.1 * rng.standard_normal((200, 32))
    large = centres[50] + 0.08 * rng.standard_normal((150, 32))
    v = np.concatenate([centres, near, large, centres[60:90], centres[60:70], 3 * centres[70:80]]).astype(np.float32)
    ids = rng.permutation(len(v)).tolist()
    df = spark.createDataFrame(list(zip(ids, v.tolist(), [0] * len(v))), "vec_id long, embedding array<float>, id int")
    got = {r.vec_id: tuple(r)[1:] for r in embedding_groups.near_duplicate_vectors(df, recall=0.99999).collect()}
    assert got == brute_force(ids, v.astype(float))


def test_vectors_that_cannot_be_compared_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [0.0, 0.0]), (7, [1.0, None]),
            (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0]), (11, [1e30, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, embedding_groups.near_duplicate_vectors(df).collect()), key=repr)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10)] + [(None, 0, None, True)]
    assert got == sorted(alone + [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (11, 3, 1, False)], key=repr)
    assert embedding_groups.near_duplicate_vectors(df.limit(0)).count() == 0


def test_more_vectors_get_more_tables_for_the_same_recall():
    for n in (10, 10_000, 10**9):
        bits, tables = embedding_groups.hash_tables(n, 0.95, 0.98)
        same = (1 - np.arccos(0.95) / np.pi) ** bits
        assert 1 - (1 - same) ** tables >= 0.98 and n / 2**bits <= embedding_groups.BUCKET
