"""The corpus pipeline: what each stage keeps, and the whole run."""

import pytest

import corpus_pipeline

WORDS = ["the cat", "sat on", "a mat", "and saw", "old birds", "in tall", "green trees", "by the", "river bank", "at dawn"]


def text(k):
    """Made-up English of 60 words, different for each ``k``."""
    return " ".join(f"{WORDS[(i * (k + 1) + k) % 10]} {'xyz'[i % 3] * (k + 1)}" for i in range(20))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, text(k)) for k in range(8)] + [(10, text(0)), (11, text(1) + " end"), (12, "1234 ..."), (13, None),
            (14, text(8) + " " + "one two three four five six seven eight nine ten"), (None, "a row without id")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "One two three four five six seven eight nine ten.")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_clean_documents_whole(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns = docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.schema == columns
        kept.append({r.doc_id for r in docs.collect()})
    clean = {None, *range(8)}
    assert kept == [clean | {10, 11, 14}, clean | {14}, clean]


def test_run_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.collect()} == {None, *range(8)}
