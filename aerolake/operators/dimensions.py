"""Dimension audits: ids that readings report but a dimension lacks, and
dimension rows that no reading ever mentions. Also completes the station dimension.

Each audit aggregates the readings by id first (one row per id, combined
map-side) and only then compares with the dimension, so the comparison joins
two tables sized by the number of ids, not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.staging import explode_readings
from aerolake.plans.broadcast import small_side
from aerolake.plans.materialize import materialize
from aerolake.sources import versions
from aerolake.sources.landing import found_stations

STATION_SCHEMA = ("location_id long, location_name string, city string, country string, "
                  "latitude double, longitude double")


def _missing_ids(readings: DataFrame, id_col: str, other_col: str, other_name: str,
                 dimension: DataFrame, dim_key: str) -> DataFrame:
    per_id = (readings.where(F.col(id_col).isNotNull())
              .groupBy(id_col)
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_distinct(other_col).alias(other_name),
                   F.min("last_updated").alias("first_utc"),
                   F.max("last_updated").alias("last_utc")))
    known = dimension.select(F.col(dim_key).alias(id_col)).where(F.col(id_col).isNotNull())
    return per_id.join(small_side(known), id_col, "left_anti")


def unknown_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sensor ids in readings with no row in the sensor dimension.

    Columns: sensor_id, readings, locations (distinct non-NULL station ids),
    first_utc, last_utc (NULL when no reading has a time).
    """
    return _missing_ids(readings, "sensor_id", "location_id", "locations", sensors, "sensor_id") \
        .select("sensor_id", "readings", "locations", "first_utc", "last_utc")


def unknown_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids in readings with no row in the station dimension."""
    return _missing_ids(readings, "location_id", "sensor_id", "sensors", stations, "location_id") \
        .select("location_id", "readings", "sensors", "first_utc", "last_utc")


def silent_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Dimension sensors that no reading mentions, whatever its value or time."""
    seen = readings.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    return sensors.join(seen, "sensor_id", "left_anti").select("sensor_id", "location_id", "parameter")


def complete_stations(spark: SparkSession, path: str, snapshots: DataFrame, lookups: DataFrame,
                      unnamed_path: str) -> None:
    """Add stations that readings report to the stored dimension, and fill in missing coordinates.

    A station is added if a city search names it; the latest search counts. Its country stays NULL. Coordinates
    come from the station's latest reading that has both; a stored station keeps its own unless
    one is missing. Reported stations that no search names are written to ``unnamed_path``, a new folder.

    ``path`` is a versioned table and changes in one step, so a failed run leaves the old dimension.
    Running again changes nothing.
    """
    stored = versions.read_version(spark, path, STATION_SCHEMA)
    placed = F.col("last_updated").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = F.when(placed, F.struct("last_updated", "landed_at", "snapshot_name", "position"))
    # One row for each station, used three times below.
    reported = materialize(explode_readings(snapshots).where(F.col("location_id").isNotNull()).groupBy("location_id")
                           .agg(F.max_by(F.struct("latitude", "longitude"), order).alias("place")))

    lacking = F.col("place").isNotNull() & (F.col("latitude").isNull() | F.col("longitude").isNull())
    kept = stored.join(reported, "location_id", "left").select(
        "location_id", "location_name", "city", "country",
        *[F.when(lacking, F.col(f"place.{c}")).otherwise(F.col(c)).alias(c) for c in ("latitude", "longitude")])

    new = (reported.join(stored, "location_id", "left_anti")
           .join(found_stations(lookups), "location_id", "left"))
    added = new.where(F.col("location_name").isNotNull()).select(
        "location_id", "location_name", "city", F.lit(None).cast("string").alias("country"),
        "place.latitude", "place.longitude")
    new.where(F.col("location_name").isNull()).select("location_id").write.parquet(unnamed_path)
    versions.replace_table(kept.unionByName(added), path)
