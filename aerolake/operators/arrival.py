"""When readings arrive: how late they land, and what was known at which time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.staging import explode_readings

SECOND = 1_000_000  # microseconds
HOUR = 3600 * SECOND


def landing_delays(snapshots: DataFrame) -> DataFrame:
    """Per station, the spread of the time between a reading and its landing, in seconds.

    Every landing of a reading with a station and time counts. The percentiles are delays that occur:
    the smallest that at least 50, 95 or 99 percent of the station's delays do not exceed.

    Equal delays are counted first. They are then ranked hour by hour, each hour starting from
    the number of shorter delays, so that no task sorts all delays of a busy station.
    """
    delay = F.unix_micros("landed_at") - F.unix_micros("last_updated")
    counts = (explode_readings(snapshots).select("location_id", delay.alias("delay"))
              .where(F.col("location_id").isNotNull() & F.col("delay").isNotNull())
              .groupBy("location_id", "delay").agg(F.count("*").alias("n"))
              .withColumn("hour", F.floor(F.col("delay") / HOUR)))

    station = Window.partitionBy("location_id")
    earlier = station.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = counts.groupBy("location_id", "hour").agg(F.sum("n").alias("in_hour")).select(
        "location_id", "hour", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("shorter"),
        F.sum("in_hour").over(station).alias("readings"))

    within = Window.partitionBy("location_id", "hour").orderBy("delay")
    ranked = (counts.withColumn("so_far", F.sum("n").over(within)).join(hours, ["location_id", "hour"])
              .withColumn("not_above", F.col("shorter") + F.col("so_far")))

    def percentile(percent: int):
        return F.min(F.when(F.col("not_above") * 100 >= F.col("readings") * percent, F.col("delay"))) / SECOND

    return ranked.groupBy("location_id").agg(
        F.max("readings").alias("readings"), (F.min("delay") / SECOND).alias("min_delay"),
        percentile(50).alias("median_delay"), percentile(95).alias("p95_delay"), percentile(99).alias("p99_delay"),
        (F.max("delay") / SECOND).alias("max_delay"))


def reading_versions(snapshots: DataFrame) -> DataFrame:
    """Every value that a reading has had, with the period in which it was the known one.

    A reading is a sensor and a time. A version starts when a document lands with another value than
    the one known before, NULL included, and ends when the next one starts. Of documents that land
    at the same moment the last one counts. ``valid_to`` is NULL for the value known now.

    Copies are combined before the shuffle, and the window of a reading holds one row for each moment at
    which it landed.
    """
    key = ["sensor_id", "last_updated"]
    known = (explode_readings(snapshots)
             .where(F.col("sensor_id").isNotNull() & F.col("last_updated").isNotNull())
             .groupBy(*key, "landed_at")
             .agg(F.max_by("value", F.struct("snapshot_name", "position")).alias("value")))
    order = Window.partitionBy(*key).orderBy("landed_at")
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(order)) | (F.row_number().over(order) == 1)
    return (known.withColumn("changed", changed).where("changed")
            .select(*key, F.row_number().over(order).cast("long").alias("version"), "value",
                    F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to")))
