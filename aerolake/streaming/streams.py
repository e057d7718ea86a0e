"""Structured Streaming jobs over the landing zone.

Each job reads newly landed documents with the file source (which records in
its checkpoint which files it has taken) and applies the same transforms as
the batch jobs. Every job takes its checkpoint folder as an argument; a
restart with the same folder resumes after the last committed micro-batch,
so no document is lost or taken twice. None of them uses a watermark:
readings arrive hours to weeks late, and a late, never-seen key must still
count.

Sinks are either Spark's file sink (exactly once through its own commit log)
or ``foreachBatch`` writers that are idempotent per batch id, so replaying a
batch after a failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators import mart, quality, reports
from aerolake.operators.latest import latest_per_group
from aerolake.operators.staging import STAGED_COLUMNS, explode_readings, stage_readings
from aerolake.plans.broadcast import small_side
from aerolake.plans.materialize import sorted_parts, stored_rows
from aerolake.sources import landing, versions

# Arrival order of a reading inside the stream: landing time, name, position.
ARRIVAL = ("landed_at", "snapshot_name", "position")


def prepare_streaming(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk and is
    snapshotted to the checkpoint), unless the session already chose a store.
    Keyed state here grows with the number of distinct keys."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "",
                                     "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def snapshot_stream(spark: SparkSession, landing_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed documents as a stream, with the fixed snapshot schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch. New files anywhere under the landing folder are picked up,
    also in partitions of earlier fetch dates and with old modification times,
    as a backfill may leave them.
    """
    reader = (spark.readStream.schema(landing.SNAPSHOT_SCHEMA)
              .option("timestampFormat", landing.LANDED_AT_FORMAT)
              .option("mode", "FAILFAST")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing_path).select(*landing.SNAPSHOT_SCHEMA.fieldNames())


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_raw_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Copy each landed document once into the raw table, by fetch date.

    The file sink's commit log makes the copy exactly once across restarts.
    """
    out = landing.with_fetch_date(stream)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .partitionBy("fetch_date").option("path", table_path))
    return _start(writer, checkpoint, available_now)


def start_mart_load(stream: DataFrame, stations: DataFrame, sensors: DataFrame,
                    mart_path: str, rejects_path: str, checkpoint: str, run_date,
                    available_now: bool = True) -> StreamingQuery:
    """Recurring deduplicated incremental load of each micro-batch.

    A batch is staged, reduced to its earliest arrival per key, and appended
    where its key is unseen in the mart as it stands. Replaying a batch after
    a failure appends nothing new (its keys are stored by then), and its
    rejects are written to a folder named by the batch id, overwritten on
    replay.
    """
    spark = stream.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        staged = stage_readings(batch, stations, sensors, keep_arrival=True)
        rows = stored_rows(mart.mart_projection(staged, run_date, ("sensor_id", *ARRIVAL)), small_groups=True)
        (mart.null_key_rejects(rows).select(*mart.REJECT_COLUMNS)
         .write.mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/batch_id={batch_id}"))
        with sorted_parts(rows.sparkSession):  # deduplication sorts the rows of each task
            mart.load_projected(spark, rows, mart_path, dedupe=True)

    return _start(stream.writeStream.foreachBatch(load), checkpoint, available_now)


def latest_state(stream: DataFrame) -> DataFrame:
    """Running latest reading per sensor: state is one row per sensor.

    The ordering struct puts a newer reading first and, for equal times, the
    earlier arrival, so a late-landing older reading never wins.
    """
    return latest_per_group(explode_readings(stream), ["sensor_id"], "last_updated", ARRIVAL,
                            ["location_id", "last_updated", "value"])


LATEST_SCHEMA = ("sensors_id long, locations_id long, pollutant string, datetime_utc timestamp, value double, "
                 "batch_id long")
# Data folders of the latest values before they are merged into one.
MAX_LATEST_FOLDERS = 100


def read_latest_values(spark: SparkSession, path: str) -> DataFrame:
    """The latest value of every sensor: what the last micro-batch that changed it wrote."""
    columns = [c.split()[0] for c in LATEST_SCHEMA.split(", ")][:-1]
    return (versions.read_version(spark, path, LATEST_SCHEMA).groupBy("sensors_id")
            .agg(F.max_by(F.struct(*columns[1:]), "batch_id").alias("r")).select("sensors_id", "r.*"))


def start_latest_values(stream: DataFrame, sensors: DataFrame, output_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest reading per sensor, labelled.

    A micro-batch writes only the sensors that it changed, as a new version of the
    output table, so readers (see :func:`read_latest_values`) find a complete table at any time. After many
    batches all rows are merged into one folder. A replayed batch writes the same values again.
    """
    spark, labels = stream.sparkSession, small_side(sensors.select("sensor_id", "pollutant"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        rows = (changed.join(labels, "sensor_id", "left")
                .select(F.col("sensor_id").alias("sensors_id"), F.col("location_id").alias("locations_id"),
                        "pollutant", F.col("last_updated").alias("datetime_utc"), "value",
                        F.lit(batch_id).cast("long").alias("batch_id")))
        folders = versions.folders_of(spark, output_path) + versions.store(rows, output_path)
        versions.publish(spark, output_path, folders)
        if len(folders) > MAX_LATEST_FOLDERS:
            merged = read_latest_values(spark, output_path).withColumn("batch_id", F.lit(batch_id).cast("long"))
            versions.replace_table(merged, output_path)

    writer = latest_state(stream).writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def start_dedupe_readings(stream: DataFrame, stations: DataFrame, sensors: DataFrame,
                          output_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Emit each reading key once, the first time it arrives, however late.

    The key is the mart key plus the sensor id when the parameter is NULL.
    Micro-batch n keeps its earliest arrival per key (a map-side-combined
    aggregate), drops keys emitted by batches before n, and writes its rows
    under ``batch_id=n``. The emitted keys are the seen-key set; they are
    kept in the checkpoint folder, laid out by reading date so a batch only
    reads the dates it touches. A replayed batch compares with batches
    before it only and overwrites its own folders, so it emits the same rows
    again and never a key twice.
    """
    spark = stream.sparkSession
    out = output_path.rstrip("/")
    seen_path = f"{checkpoint.rstrip('/')}/seen_keys"
    payload = ["location_id", "sensor_id", "parameter", "value", "last_updated"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        staged = stage_readings(batch, stations, sensors, keep_arrival=True)
        firsts = mart.dedupe_readings(staged, payload).withColumn(
            "_sensor_key", F.when(F.col("parameter").isNull(), F.col("sensor_id")))
        if mart.path_exists(spark, seen_path):
            # Stored, so that finding their time range does not decode the documents once more.
            firsts = stored_rows(firsts)
            seen = (spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
                    .where((F.col("batch_id") < batch_id) & mart.within(mart.time_range(firsts))))
            firsts = firsts.join(seen, [firsts[c].eqNullSafe(seen[c]) for c in DEDUPE_KEY],
                                 "left_anti")
        firsts.select(*payload).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        (spark.read.parquet(f"{out}/batch_id={batch_id}")
         .select(*DEDUPE_KEY[:3],
                 F.when(F.col("parameter").isNull(), F.col("sensor_id")).alias("_sensor_key"),
                 F.to_date("last_updated").alias("reading_date"))
         .write.mode("overwrite").partitionBy("reading_date")
         .parquet(f"{seen_path}/batch_id={batch_id}"))

    return _start(stream.writeStream.foreachBatch(emit), checkpoint, available_now)


DEDUPE_KEY = ("location_id", "parameter", "last_updated", "_sensor_key")
SEEN_SCHEMA = ("location_id long, parameter string, last_updated timestamp, _sensor_key long, "
               "batch_id long, reading_date date")


def start_check_counts(stream: DataFrame, stations: DataFrame, sensors: DataFrame,
                       output_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running failure counts of the row-level checks (one state row)."""
    staged = stage_readings(stream, stations, sensors).select(*STAGED_COLUMNS)
    names = [f"not_null_{c}" for c in quality.NOT_NULL_COLUMNS] + ["value_out_of_range"]
    counts = staged.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in quality.NOT_NULL_COLUMNS],
        F.count_if(quality.out_of_range(staged)).alias("value_out_of_range"))

    def publish(totals: DataFrame, batch_id: int) -> None:
        (totals.unpivot([], names, "check_name", "failures")
         .select("check_name", F.col("failures").cast("long").alias("failures"))
         .write.mode("overwrite").parquet(output_path))

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def start_reports(stream: DataFrame, sensors: DataFrame, output_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Refresh the three report datasets as documents land.

    Each micro-batch touches only its own readings plus two compact tables:

    * time_series: the batch's labelled points, written under the batch id
      (overwritten on replay), so the dataset is the union of batch folders;
    * latest_values: the stored per-sensor latest rows merged with the
      batch's, one row per sensor;
    * box_plot: exact box statistics from running value counts per
      pollutant (one row per distinct value), merged with the batch's.

    The two merged tables are versioned by batch id: batch n reads version
    n-1 and writes version n, so a replay rewrites the same version.
    """
    spark = stream.sparkSession
    base = output_dir.rstrip("/")
    labels = sensors.select(F.col("sensor_id").alias("sensors_id"), "pollutant")

    def previous(name: str, batch_id: int) -> DataFrame | None:
        path = f"{base}/_state/{name}/v={batch_id - 1}"
        return spark.read.parquet(path) if batch_id > 0 else None  # fails if the version is lost

    def refresh(batch: DataFrame, batch_id: int) -> None:
        readings = reports.report_readings(batch, sensors)
        (reports.time_series(batch, sensors)
         .write.mode("overwrite").parquet(f"{base}/time_series/batch_id={batch_id}"))

        latest = latest_per_group(readings, ["sensors_id"], "datetime_utc", ARRIVAL,
                                  ["locations_id", "datetime_utc", "value", *ARRIVAL])
        before = previous("latest", batch_id)
        if before is not None:
            latest = latest_per_group(before.unionByName(latest), ["sensors_id"], "datetime_utc",
                                      ARRIVAL, ["locations_id", "datetime_utc", "value", *ARRIVAL])
        latest.write.mode("overwrite").parquet(f"{base}/_state/latest/v={batch_id}")
        (spark.read.parquet(f"{base}/_state/latest/v={batch_id}")
         .join(F.broadcast(labels), "sensors_id", "inner")
         .select("pollutant", "sensors_id", "datetime_utc", "value")
         .write.mode("overwrite").parquet(f"{base}/latest_values"))

        counts = reports.value_counts_by_pollutant(readings)
        before = previous("value_counts", batch_id)
        if before is not None:
            counts = (before.unionByName(counts).groupBy("pollutant", "value")
                      .agg(F.sum("cnt").alias("cnt")))
        counts.write.mode("overwrite").parquet(f"{base}/_state/value_counts/v={batch_id}")
        (reports.box_stats_from_counts(spark.read.parquet(f"{base}/_state/value_counts/v={batch_id}"))
         .write.mode("overwrite").parquet(f"{base}/box_plot"))

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)
