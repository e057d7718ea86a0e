"""Tables that change in one step.

A table is a folder with two parts. ``data`` holds one folder ``load=<id>`` for each
write, which never changes once it is written. ``versions`` holds, for each
version of the table, the list of data folders that make it up. A write first
stores its rows in full, and then adds a version. Spark marks the new version
as complete last, so readers see either the old table or the new one, and a write
stopped at any point leaves the old one. Folders that no version lists are
leftovers of stopped writes; nobody reads them.

One job writes to a table at a time; any number may read. A reader that
started on an older version can finish, since its files stay.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where to look for the place of each row.
LOAD = "load"


def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m[1]) for m in map(re.compile("version=([0-9]+)$").match, _names(spark, f"{path}/versions")) if m)


def current_version(spark: SparkSession, path: str) -> int | None:
    """The last complete version; None if there is no table."""
    path = path.rstrip("/")
    return next((v for v in reversed(_version_numbers(spark, path))
                 if path_exists(spark, f"{path}/versions/version={v}/_SUCCESS")), None)


def folders_of(spark: SparkSession, path: str, version: int | None = None) -> list[str]:
    """Data folders of a version, the current one by default. There is one for each
    write, or for each value of the partition column in it."""
    path = path.rstrip("/")
    version = version or current_version(spark, path)
    if version is None:
        return []
    return [r.folder for r in spark.read.schema("folder string").json(f"{path}/versions/version={version}").collect()]


def read_folders(spark: SparkSession, path: str, folders: Iterable[str], schema) -> DataFrame:
    """The rows of some data folders, with the write they come from in column ``load``."""
    base = f"{path.rstrip('/')}/data"
    paths = [f"{base}/{folder}" for folder in folders]
    reader = spark.read.schema(schema).option("basePath", base)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], schema).selectExpr("*", f"'' AS {LOAD}")


def read_version(spark: SparkSession, path: str, schema, version: int | None = None) -> DataFrame:
    """The table as of a version, the current one by default."""
    return read_folders(spark, path, folders_of(spark, path, version), schema).drop(LOAD)


def store(df: DataFrame, path: str, partition: str | None = None) -> list[str]:
    """Write rows to a new data folder that no version lists yet. Returns its parts."""
    spark, path, load = df.sparkSession, path.rstrip("/"), f"{LOAD}={uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition) if partition else df.write
    writer.parquet(f"{path}/data/{load}")
    if not partition:
        return [load]
    return [f"{load}/{name}" for name in _names(spark, f"{path}/data/{load}") if name.startswith(f"{partition}=")]


def store_each(df: DataFrame, path: str, write: str, partition: str) -> dict[str, list[str]]:
    """Like :func:`store`, for the rows of many writes at once: column ``write`` tells them apart.

    Returns the parts of each write by its value, as text. That column itself is not stored."""
    spark, path, load = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    named = df.withColumn(LOAD, F.concat(F.lit(f"{load}-"), F.col(write).cast("string"))).drop(write)
    named.write.mode("append").partitionBy(LOAD, partition).parquet(f"{path}/data")
    start = f"{LOAD}={load}-"
    return {name.removeprefix(start): [f"{name}/{part}" for part in _names(spark, f"{path}/data/{name}")
                                       if part.startswith(f"{partition}=")]
            for name in _names(spark, f"{path}/data") if name.startswith(start)}


def publish(spark: SparkSession, path: str, folders: Iterable[str]) -> int:
    """Make ``folders`` the content of the table, as a new version."""
    path = path.rstrip("/")
    version = max(_version_numbers(spark, path), default=0) + 1
    (spark.createDataFrame([(f,) for f in sorted(folders)], "folder string").coalesce(1)
     .write.mode("error").json(f"{path}/versions/version={version}"))
    return version


def publish_each(spark: SparkSession, path: str, writes: Iterable[list[str]]) -> None:
    """Publish many writes in order, each as a version that adds its folders to the version before.

    The lists of all these versions are written together. Then one version after the other is marked as complete."""
    path, writes = path.rstrip("/"), list(writes)
    if not writes:
        return
    start = max(_version_numbers(spark, path), default=0) + 1
    numbers = range(start, start + len(writes))
    since = [(f, start) for f in folders_of(spark, path)] + [(f, v) for v, added in zip(numbers, writes) for f in added]
    (spark.createDataFrame(since, "folder string, since int").coalesce(1)
     .select("folder", F.explode(F.sequence("since", F.lit(numbers[-1]))).alias("version"))
     .write.mode("append").partitionBy("version").json(f"{path}/versions"))
    for version in numbers:
        fs, complete = _hadoop_fs(spark, f"{path}/versions/version={version}/_SUCCESS")
        fs.create(complete).close()


def create_view(spark: SparkSession, path: str, name: str) -> None:
    """Point the view ``name`` to the current version of a table without partitions.

    The catalog changes a view in one step, and views over it follow at their next query,
    new columns included.
    """
    files = " UNION ALL ".join(f"SELECT * FROM parquet.`{path.rstrip('/')}/data/{f}`" for f in folders_of(spark, path))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {files}")


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> int:
    """Make ``df`` the whole content of the table."""
    return publish(df.sparkSession, path, store(df, path, partition))
