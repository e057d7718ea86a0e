"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)`` and
returns a table, which is written as Parquet and read again as the next
step's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm import decontamination, languages, ngram_join, packing
from aerolake.llm.jobs import read_tokenizer
from aerolake.plans.workspace import work_area
from aerolake.sources.tables import prepare_session, read_table


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are not in any language."""
    prepare_session(spark)
    return languages.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare_session(spark)
    return ngram_join.keep_one_of_each(docs, n=5, percent=80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    prepare_session(spark)
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``."""
    docs, folder = read_table(spark, base_dir, "documents"), work_area(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
