"""Report datasets built from the raw snapshots: the report frame, the time
series, and the latest values per sensor.

Reports read every reading of every landed document, so repeated polls weight
the results; they never deduplicate by themselves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.columns import parse_utc_instant
from aerolake.operators import distribution
from aerolake.operators.latest import latest_per_group
from aerolake.operators.staging import enrich, explode_readings
from aerolake.plans.broadcast import small_side
from aerolake.sources import landing
from aerolake.sources.landing import city_snapshots

ARRIVAL = ("landed_at", "snapshot_name", "position")


def report_readings(snapshots: DataFrame, sensors: DataFrame,
                    keep_arrival: bool = True) -> DataFrame:
    """Every reading under report names, with the sensor's display label.

    Columns: datetime_utc, value, latitude, longitude, sensors_id,
    locations_id, pollutant (NULL for an unknown sensor), and the arrival
    columns when ``keep_arrival``.
    """
    labels = sensors.select(F.col("sensor_id").alias("sensors_id"), "pollutant")
    r = explode_readings(snapshots).select(
        F.col("last_updated").alias("datetime_utc"),
        "value", "latitude", "longitude",
        F.col("sensor_id").alias("sensors_id"),
        F.col("location_id").alias("locations_id"),
        *(ARRIVAL if keep_arrival else ()),
    )
    out = r.join(small_side(labels), "sensors_id", "left")
    cols = ["datetime_utc", "value", "latitude", "longitude", "sensors_id",
            "locations_id", "pollutant"]
    return out.select(*cols, *(ARRIVAL if keep_arrival else ()))


def report_rows(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """The report frame, globally sorted by time then sensor, NULLs last.

    The sort is a range-partitioned global sort, so it spreads over all
    tasks; equal (time, sensor) pairs keep no particular order.
    """
    return report_readings(snapshots, sensors, keep_arrival=False).orderBy(
        F.asc_nulls_last("datetime_utc"), F.asc_nulls_last("sensors_id"))


def latest_readings(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Latest reading of every sensor with its station and display label.

    The arg-max runs on the bare readings; the label lookup touches only its
    one-row-per-sensor result.
    """
    latest = latest_per_group(
        explode_readings(snapshots), ["sensor_id"], "last_updated", ARRIVAL,
        ["location_id", "last_updated", "value"],
    )
    labels = sensors.select("sensor_id", "pollutant")
    return latest.join(small_side(labels), "sensor_id", "left").select(
        F.col("sensor_id").alias("sensors_id"),
        F.col("location_id").alias("locations_id"),
        "pollutant",
        F.col("last_updated").alias("datetime_utc"),
        "value",
    )


def latest_by_pollutant(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Latest values dataset: one labelled value per sensor with a known label.

    Sensors that share a pollutant stay separate rows.
    """
    return (latest_readings(snapshots, sensors)
            .where(F.col("pollutant").isNotNull())
            .select("pollutant", "sensors_id", "datetime_utc", "value"))


def station_latest_values(snapshots: DataFrame, stations: DataFrame,
                          sensors: DataFrame) -> DataFrame:
    """Latest reading per sensor with station names and sensor parameter.

    The arg-max runs on the bare readings first, and only its result (one row
    per sensor) is enriched, so the lookups touch the small side only.
    """
    latest = latest_per_group(
        explode_readings(snapshots), ["sensor_id"], "last_updated", ARRIVAL,
        ["location_id", "value", "last_updated"],
    )
    return enrich(latest, stations, sensors, ("parameter", "unit")).select(
        "sensor_id", "location_id", "location_name", "city", "country",
        "parameter", "unit", "value", "last_updated",
    )


def time_series(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every labelled reading as a point, ordered by time within a pollutant.

    No resampling or averaging: repeats stay. Range partitioning on
    (pollutant, time) splits even a dominant pollutant across tasks, and the
    series is never gathered into one list.
    """
    return (
        report_readings(snapshots, sensors, keep_arrival=False)
        .where(F.col("pollutant").isNotNull())
        .select("pollutant", "datetime_utc", "value", "sensors_id", "locations_id")
        .orderBy(F.asc("pollutant"), F.asc_nulls_last("datetime_utc"))
    )


def box_readings(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Report readings that a box plot counts: labelled, with a number value."""
    return report_readings(snapshots, sensors, keep_arrival=False)


def box_stats(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Box-plot statistics per pollutant (exact Hazen quartiles)."""
    return distribution.box_stats(box_readings(snapshots, sensors), ["pollutant"])


def value_counts_by_pollutant(readings: DataFrame) -> DataFrame:
    """Distinct (pollutant, value) pairs of report readings with their counts."""
    return distribution.value_counts(readings, ["pollutant"])


def box_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Box-plot statistics per pollutant from (pollutant, value, cnt) rows."""
    return distribution.box_stats_of_counts(counts, ["pollutant"])


def box_stats_by_station(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Box-plot statistics per station and pollutant."""
    return distribution.box_stats(box_readings(snapshots, sensors), ["locations_id", "pollutant"])


def box_stats_by_city(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Box-plot statistics per city slug (from the file name) and pollutant."""
    labels = sensors.select(F.col("sensor_id").alias("sensors_id"), "pollutant")
    readings = (snapshots.withColumn("slug", landing.name_slug(F.col("snapshot_name")))
                .where(F.col("slug").isNotNull())
                .select("slug", F.explode("results").alias("r"))
                .select("slug", F.col("r.value").alias("value"),
                        F.col("r.sensorsId").alias("sensors_id"))
                .join(small_side(labels), "sensors_id", "left"))
    return distribution.box_stats(readings, ["slug", "pollutant"])

def box_outliers(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings beyond 1.5 interquartile ranges from their pollutant's quartiles."""
    return distribution.outliers(box_readings(snapshots, sensors), ["pollutant"]).select(
        "pollutant", "sensors_id", "locations_id", "datetime_utc", "value")


def outliers_by_station(snapshots: DataFrame, sensors: DataFrame) -> DataFrame:
    """Outlier counts per station and pollutant against the group's own fences."""
    return distribution.outlier_counts(box_readings(snapshots, sensors),
                                       ["locations_id", "pollutant"])


def approx_box_stats(snapshots: DataFrame, sensors: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact n, min, max and sketch-based quartiles per pollutant."""
    return distribution.approx_box_stats(box_readings(snapshots, sensors), ["pollutant"],
                                         accuracy=accuracy)


REPORT_DATASETS = ("time_series", "box_plot", "latest_values")


def report_datasets(snapshots: DataFrame, sensors: DataFrame) -> dict[str, DataFrame]:
    """The three report datasets of one selection of snapshots."""
    return {
        "time_series": time_series(snapshots, sensors),
        "box_plot": box_stats(snapshots, sensors),
        "latest_values": latest_by_pollutant(snapshots, sensors),
    }


def has_readings(snapshots: DataFrame) -> bool:
    """True when the selection holds at least one reading (stops at the first)."""
    return not snapshots.where(F.size("results") > 0).select("snapshot_name").isEmpty()


def write_reports(spark: SparkSession, snapshots: DataFrame, sensors: DataFrame,
                  output_dir: str) -> DataFrame:
    """Overwrite the three report datasets under ``output_dir``.

    With no readings in the selection each dataset is written empty with its
    full schema and the status is 'no_data'. Any other failure raises. The
    flattened readings are not recomputed per dataset: the selection is
    persisted for the three writes and released afterwards. Returns one row
    per dataset: dataset, n_rows, status.
    """
    base = output_dir.rstrip("/")
    selected = snapshots.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = "ok" if has_readings(selected) else "no_data"
        datasets = report_datasets(selected, sensors)
        rows = []
        for name in REPORT_DATASETS:
            df = datasets[name]
            if status == "no_data":
                df = df.limit(0)
            df.write.mode("overwrite").parquet(f"{base}/{name}")
            n = spark.read.parquet(f"{base}/{name}").count()
            rows.append((name, n, status))
    finally:
        selected.unpersist()
    return spark.createDataFrame(rows, "dataset string, n_rows bigint, status string")


def report_status(snapshots: DataFrame, sensors: DataFrame, slugs: list[str]) -> DataFrame:
    """Row counts of the three datasets per city slug, with a no-data status.

    Each slug selects the snapshots whose name starts with its prefix (a
    filter Parquet can prune by); the selections are tagged, unioned and
    counted in one aggregate per slug:
    time_series rows are labelled readings, box_plot rows are pollutants with
    a number value, latest_values rows are labelled sensors with a timed
    reading. A slug whose snapshots hold no reading reports 'no_data' and 0.
    """
    spark = snapshots.sparkSession
    parts = [city_snapshots(snapshots, s).withColumn("slug", F.lit(s)) for s in slugs]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    labels = sensors.select(F.col("sensor_id").alias("sensors_id"), "pollutant")
    r = (tagged.select("slug", F.explode("results").alias("r"))
         .select("slug", F.col("r.sensorsId").alias("sensors_id"), F.col("r.value").alias("value"),
                 parse_utc_instant(F.col("r.datetime.utc")).alias("datetime_utc"))
         .join(small_side(labels), "sensors_id", "left"))
    labelled = F.col("pollutant").isNotNull()
    counts = r.groupBy("slug").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(labelled).alias("time_series"),
        F.count_distinct(F.when(labelled & F.col("value").isNotNull() & ~F.isnan("value"),
                                F.col("pollutant"))).alias("box_plot"),
        F.count_distinct(F.when(labelled & F.col("datetime_utc").isNotNull(),
                                F.col("sensors_id"))).alias("latest_values"))
    long = counts.unpivot(["slug", "readings"], list(REPORT_DATASETS), "dataset", "n_rows")
    grid = spark.createDataFrame([(s, d) for s in slugs for d in REPORT_DATASETS],
                                 "slug string, dataset string")
    has = F.coalesce(F.col("readings"), F.lit(0)) > 0
    return (grid.join(long, ["slug", "dataset"], "left")
            .select("slug", "dataset",
                    F.when(has, F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
                    F.when(has, F.lit("ok")).otherwise(F.lit("no_data")).alias("status")))


def hourly_means(readings: DataFrame) -> DataFrame:
    """Hourly aggregate per station and parameter over deduplicated readings.

    ``readings`` holds one row per reading key (as ``dedupe_readings``
    returns). NULL and NaN values are left out of the statistics; ``n``
    counts the values used. One map-side-combined aggregate; the grouping
    spreads a hot station over its hours.
    """
    v = F.col("value")
    usable = readings.where(F.col("parameter").isNotNull() & v.isNotNull() & ~F.isnan(v))
    return (usable.groupBy("location_id", "parameter",
                           F.date_trunc("hour", "last_updated").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean_value"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value")))
