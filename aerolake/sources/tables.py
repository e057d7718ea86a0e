"""Readers for the stored tables (landing snapshots, replies, dimensions, mart).

Every reader takes the folder that holds the tables as an argument; nothing here
names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.spread import spread

TABLES = (
    "snapshots",
    "responses",
    "city_lookups",
    "stations",
    "sensors",
    "mart_readings",
)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings the readers rely on.

    All instants are UTC; adaptive execution re-plans joins and coalesces
    shuffle partitions at run time, and splits skewed join partitions (one
    station carries a large share of all readings). Timestamps are written in
    the form whose statistics Parquet readers can use to skip data. Python
    tasks get their rows in small batches, however long the rows are. Tables and
    landing zones of thousands of folders are listed by a few tasks, not by one for each folder.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
             str(4 * spark.sparkContext.defaultParallelism))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<base_dir>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents; spread when stored in fewer row groups than cores."""
    return spread(read_table(spark, base_dir, "snapshots"))


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensors")


def mart_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "mart_readings"))


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "responses"))


def city_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_lookups")
