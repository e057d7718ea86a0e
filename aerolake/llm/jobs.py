"""Corpus jobs over a folder of stored tables.

Each job takes ``(spark, base_dir)``, reads whole tables from ``base_dir`` and
returns one DataFrame. Tokenizer files come from the folder in the
environment variable ``TOKENIZER_DIR``. Files that a job writes go to a new
folder under the session's work area.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm import (attribution, decontamination, embedding_groups, languages, masked_lm, mixing, ngram_join,
                          packing, sharding, source_divergence, warc, wavelet)
from aerolake.plans.workspace import work_area
from aerolake.sources.tables import read_table


def read_tokenizer(name: str, folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return ngram_join.near_duplicates(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, base_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = work_area(spark, "token_files")
    files = wavelet.write_tokens(read_table(spark, base_dir, "documents"), read_tokenizer("word_bpe_49k.json"), folder)
    return wavelet.read_tokens(files, folder)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.shard_documents(read_table(spark, base_dir, "documents"), work_area(spark, "slot_map"))


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution.section_tokens(read_table(spark, base_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return decontamination.contaminated_documents(read_table(spark, base_dir, "documents"),
                                                  read_table(spark, base_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return embedding_groups.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = work_area(spark, "archives")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.read_records(warc.write_pages(read_table(spark, base_dir, "pages"), folder, now), folder)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return languages.document_languages(read_table(spark, base_dir, "documents"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return masked_lm.score_documents(read_table(spark, base_dir, "documents"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_divergence.source_divergence(read_table(spark, base_dir, "documents"))
