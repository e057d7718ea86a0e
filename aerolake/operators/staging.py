"""Staging: unnest snapshot documents into typed readings and enrich them.

A snapshot row is one landed JSON document: ``meta`` plus a ``results`` array
with one element per sensor of the polled station. Staging turns each element
into one reading row. Nothing is filtered or deduplicated here; repeated polls
and copies stay, as the mart load and the reports expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.columns import UTC_INSTANT_FORMAT, parse_utc_instant
from aerolake.plans.broadcast import small_side

STAGED_COLUMNS = (
    "location_id", "location_name", "city", "country", "latitude", "longitude",
    "sensor_id", "parameter", "value", "unit", "last_updated",
)

# The fixed station and the six-sensor decode used by the single-station
# staging form: station literals, unit, and sensor id -> parameter code.
SINGLE_STATION = {
    "location_name": "Veltmoor Kerbside 3",
    "city": "Veltmoor",
    "country": "GR",
    "unit": "µg/m³",
}
SINGLE_STATION_SENSORS = {
    90000100: "CO",
    90000101: "NO2",
    90000102: "O3",
    90000103: "PM10",
    90000104: "PM2.5",
    90000105: "SO2",
}


def explode_readings(snapshots: DataFrame) -> DataFrame:
    """One row per ``results`` element, with arrival columns kept for tie-breaks.

    NULL or empty arrays give no rows (``posexplode``, not the outer form).
    Output: snapshot_name, landed_at, position, location_id, sensor_id, value,
    latitude, longitude, last_updated.
    """
    return (
        snapshots
        .select("snapshot_name", "landed_at",
                F.posexplode("results").alias("position", "r"))
        .select(
            "snapshot_name",
            "landed_at",
            F.col("position").cast("int").alias("position"),
            F.col("r.locationsId").alias("location_id"),
            F.col("r.sensorsId").alias("sensor_id"),
            F.col("r.value").alias("value"),
            F.col("r.coordinates.latitude").alias("latitude"),
            F.col("r.coordinates.longitude").alias("longitude"),
            parse_utc_instant(F.col("r.datetime.utc")).alias("last_updated"),
        )
    )


def flatten_readings(snapshots: DataFrame) -> DataFrame:
    """Typed readings with no enrichment, one per results element."""
    return explode_readings(snapshots).select(
        "snapshot_name", "position", "location_id", "sensor_id", "value",
        "latitude", "longitude", "last_updated",
    )


def enrich(readings: DataFrame, stations: DataFrame, sensors: DataFrame,
           sensor_columns=("parameter", "pollutant", "unit")) -> DataFrame:
    """Left lookups of station and sensor attributes.

    Both dimensions are keyed by id and sized by the number of stations, so
    they are broadcast (behind a size check) and the readings never shuffle.
    A reading with an unknown sensor or station keeps NULL attributes.
    """
    st = stations.select("location_id", "location_name", "city", "country")
    se = sensors.select("sensor_id", *sensor_columns)
    return (
        readings
        .join(small_side(se), "sensor_id", "left")
        .join(small_side(st), "location_id", "left")
    )


def stage_readings(snapshots: DataFrame, stations: DataFrame,
                   sensors: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The staged readings: flattened snapshots with dimension attributes.

    With ``keep_arrival`` the arrival columns (snapshot_name, landed_at,
    position) are kept after the staged columns, for deduplication by
    earliest arrival.
    """
    extra = ("snapshot_name", "landed_at", "position") if keep_arrival else ()
    return enrich(explode_readings(snapshots), stations, sensors,
                  ("parameter", "unit")).select(*STAGED_COLUMNS, *extra)


def create_staging_view(spark: SparkSession, name: str, raw: str, stations: str, sensors: str) -> None:
    """Define the staged readings as a view over tables, given by name or as ``parquet.`path` ``.

    The view keeps no data and no file list: a query after a rebuild of the raw table
    returns the new rows.
    """
    spark.sql(f"""CREATE OR REPLACE VIEW {name} AS
        SELECT r.locationsId AS location_id, st.location_name, st.city, st.country,
               r.coordinates.latitude AS latitude, r.coordinates.longitude AS longitude,
               r.sensorsId AS sensor_id, se.parameter, r.value AS value, se.unit,
               try_to_timestamp(r.datetime.utc, "{UTC_INSTANT_FORMAT}") AS last_updated,
               snapshot_name, landed_at, position
        FROM (SELECT snapshot_name, landed_at, posexplode(results) AS (position, r) FROM {raw}) AS readings
        LEFT JOIN {sensors} AS se ON se.sensor_id = r.sensorsId
        LEFT JOIN {stations} AS st ON st.location_id = r.locationsId""")


def enrich_readings(snapshots: DataFrame, stations: DataFrame,
                    sensors: DataFrame) -> DataFrame:
    """Flat readings with station names, parameter, display label and unit."""
    return enrich(explode_readings(snapshots), stations, sensors).select(
        "location_id", "sensor_id", "value", "latitude", "longitude",
        "last_updated", "location_name", "city", "country", "parameter",
        "pollutant", "unit",
    )


def decode_single_station(sensor_id) -> F.Column:
    """Literal sensor decode; an unknown or NULL id gives NULL."""
    expr = None
    for sid, code in SINGLE_STATION_SENSORS.items():
        cond = F.col(sensor_id) == F.lit(sid) if isinstance(sensor_id, str) else sensor_id == F.lit(sid)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def stage_single_station(snapshots: DataFrame) -> DataFrame:
    """Staging with fixed station literals and the literal six-sensor decode."""
    r = explode_readings(snapshots)
    return r.select(
        "location_id",
        *[F.lit(SINGLE_STATION[c]).alias(c) for c in ("location_name", "city", "country")],
        "latitude", "longitude", "sensor_id",
        decode_single_station("sensor_id").alias("parameter"),
        "value",
        F.lit(SINGLE_STATION["unit"]).alias("unit"),
        "last_updated",
    )


def revised_readings(snapshots: DataFrame) -> DataFrame:
    """Reading keys (sensor, time) reported with two or more distinct values.

    ``first_value`` and ``last_value`` come from the earliest and latest
    arrival among rows with a value; ``n_values`` counts distinct non-NULL
    values (NaN is one value). One aggregate per key, combined map-side.
    """
    r = explode_readings(snapshots).where(
        F.col("sensor_id").isNotNull() & F.col("last_updated").isNotNull())
    arrival = F.when(F.col("value").isNotNull(),
                     F.struct("landed_at", "snapshot_name", "position"))
    return (r.groupBy("sensor_id", "last_updated")
            .agg(F.count_distinct("value").alias("n_values"),
                 F.min_by("value", arrival).alias("first_value"),
                 F.max_by("value", arrival).alias("last_value"))
            .where(F.col("n_values") >= 2))
