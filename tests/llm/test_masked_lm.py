"""The masked language model: gradients, learning and scores."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm import masked_lm, words


@pytest.fixture(scope="module")
def sentences():
    """Made-up text with a strict word order, so neighbours tell a lot about a word."""
    rng = random.Random(4)
    parts = [["the", "a"], ["red", "old", "big"], ["cat", "dog", "bird"], ["eats", "sees"], ["many", "few"], ["mice", "seeds"]]
    return [" ".join(rng.choice(p) for _ in range(30) for p in parts) for _ in range(400)]


def test_gradient_equals_finite_differences(sentences):
    texts, size = pa.array(["a b c", "", sentences[0]]), 4096
    hashes = np.unique(words.word_hashes(texts, words.NOT_SPACE)[0])
    numbers = np.arange(len(hashes) + 1, dtype=np.int32) * 211
    x = masked_lm.Vocabulary(np.append(hashes, np.uint64(2 ** 64 - 1)), numbers, np.zeros(len(numbers)), size).sequence(texts)[0]
    network = masked_lm.WindowNetwork(masked_lm.WindowNetwork.new(size).weights.astype(np.float64), size)
    loss = lambda: -network.log_probabilities(x).sum() / (x != size).sum()
    gradient = np.zeros_like(network.weights)
    for name, (columns, values) in network.gradient(x).items():
        masked_lm.WindowNetwork(gradient, size).parts[name][:, columns] = values
    for i in [*np.argsort(-abs(gradient))[:200:9], *range(len(gradient) - 5000, len(gradient), 700)]:
        weight, found = network.weights[i], []
        for e in (1e-5, -1e-5):
            network.weights[i] = weight + e
            found.append(loss())
        network.weights[i] = weight
        assert gradient[i] == pytest.approx((found[0] - found[1]) / 2e-5, abs=1e-7)


def test_a_step_changes_only_weights_of_its_words():
    """With a hundred times the vocabulary, few words change hardly more weights."""
    x = np.arange(100, dtype=np.int32) * 40
    small, large = (sum(values.size for _, values in masked_lm.WindowNetwork.new(size).gradient(x).values())
                    for size in (5000, 500_000))
    assert large < 1.5 * small


@pytest.mark.parametrize("size", [4096, 5000])
def test_probabilities_of_all_words_add_up_to_one(size):
    network = masked_lm.WindowNetwork.new(size)
    total = sum(np.exp(network.log_probabilities(np.array([5, 900, w, 31, 7], np.int32))[0]) for w in range(size))
    assert total == pytest.approx(1, abs=1e-4)


def test_numbers_grow_with_the_words_and_shares_add_up_to_one():
    sizes = []
    for n in 0, 1000, 400_000:
        hashes = words.mix(np.arange(n, dtype=np.uint64))
        v = masked_lm.Vocabulary.of_counts(hashes, 1 + 10 * n // (1 + np.arange(n)))
        sizes.append(v.size)
        assert np.bincount(v.numbers, np.exp(v.shares)) == pytest.approx(np.ones(v.size), abs=1e-3)
        assert (v.shares[:-1][v.numbers[:-1] == v.numbers[-1]] > v.shares[-1]).all()
    assert sizes[0] == 1 and sizes[2] > 10 * sizes[1]


def test_unseen_words_score_below_rare_ones(spark, sentences):
    """Made-up rare words, each in one text, and unseen words in their places."""
    texts = [f"{t} rare{i}a {t} rare{i}b" for i, t in enumerate(sentences * 10)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = masked_lm.train(docs)
    tried = [(i, t) for i, t in enumerate(texts[:200])] + [(i + 200, t.replace("rare", "qx")) for i, t in enumerate(texts[:200])]
    got = {r.doc_id: r.log_likelihood for r in masked_lm.score(spark.createDataFrame(tried, docs.schema), *model).collect()}
    assert all(got[i] > got[i + 200] for i in range(200))


def test_text_in_its_order_scores_above_the_same_words_shuffled(spark, sentences):
    shuffled = [" ".join(random.Random(i).sample(t.split(), 180)) for i, t in enumerate(sentences[:20])]
    model = masked_lm.train(spark.createDataFrame([(t,) for t in sentences[20:]], "text string"))
    docs = spark.createDataFrame(list(enumerate(sentences[:20] + shuffled)), "doc_id long, text string")
    got = {r.doc_id: r for r in masked_lm.score(docs, *model).collect()}
    assert all(got[i].mean_log_likelihood > got[i + 20].mean_log_likelihood + 0.5 for i in range(20))
    assert all(r.n_words == 180 and r.log_likelihood == pytest.approx(180 * r.mean_log_likelihood) for r in got.values())


def test_odd_rows_are_scored(odd_docs, repeated_ids, no_docs):
    got = {r.doc_id: r for r in masked_lm.score_documents(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    for i in range(3):
        assert (got[i].n_words, got[i].log_likelihood, got[i].mean_log_likelihood) == (0, 0, None)
    assert got[10].log_likelihood == pytest.approx(got[11].log_likelihood, rel=1e-4) and got[13].n_words == 18_000
    assert masked_lm.score_documents(repeated_ids).count() == repeated_ids.count()
    assert masked_lm.score_documents(no_docs).count() == 0
