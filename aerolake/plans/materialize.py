"""Computing an intermediate result once for several later passes."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.workspace import shared_root, work_area

# Stored bytes for each task of a step that sorts the rows it reads. In memory they take many times as much.
SORTED_BYTES = 8 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back by every later step.

    A reliable checkpoint in the session's checkpoint folder: later passes
    read the stored rows instead of recomputing them from the raw input, and
    a lost executor does not send them back to it either.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame, small_groups: bool = False) -> DataFrame:
    """``df`` written once as Parquet in the work area, for later passes over large tables.

    Takes a small part of a checkpoint's space, and later passes read only the columns
    they need. How the rows were dealt to tasks is not kept. A task reads whole row groups; with
    ``small_groups`` these have ``SORTED_BYTES`` at most (see :func:`sorted_parts`).
    """
    path = f"{work_area(df.sparkSession, 'stored_rows')}/rows"
    writer = df.write.option("parquet.block.size", SORTED_BYTES) if small_groups else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def sorted_parts(spark: SparkSession):
    """Let each task read about ``SORTED_BYTES`` of a table, for steps that sort what they read.

    A larger table then gets more tasks, and none holds more rows. Needs rows stored in small groups."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    usual = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(key, str(min(usual, SORTED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
