"""Stations and sensors that fell silent.

Both jobs shrink the readings to one row per id, or per id and day, before anything
is sorted, so a busy station costs each task no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import utc_date
from aerolake.plans.broadcast import small_side

HOUR = 3_600_000_000  # microseconds


def stale_stations(readings: DataFrame, stations: DataFrame, run_date: dt.date, hours: int = 3) -> DataFrame:
    """Stations without a reading in the last ``hours`` before ``run_date``, 00:00 UTC.

    Covers the stations of the dimension and those that only readings report. Readings after that
    moment are left out; others count whatever their value. ``last_reading`` and ``age_hours`` are
    NULL for a station that has none.
    """
    moment = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc)
    micros = F.lit(int(moment.timestamp()) * 1_000_000)
    last = F.max(F.when(F.unix_micros("last_updated") <= micros, F.col("last_updated")))
    reported = (readings.where(F.col("location_id").isNotNull())
                .groupBy("location_id").agg(last.alias("last_reading")))
    age = micros - F.unix_micros("last_reading")
    return (stations.select("location_id", "location_name", "city").join(reported, "location_id", "full")
            .where(F.col("last_reading").isNull() | (age > hours * HOUR))
            .select("location_id", "location_name", "city", "last_reading", (age / HOUR).alias("age_hours")))


def sensor_outages(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Gaps of more than 24 hours between successive readings of a sensor.

    Only readings with a value count. ``whole_station`` tells whether all sensors of the station, by
    the dimension, were silent during the gap; it is NULL for a sensor that the dimension lacks.

    Such a gap always runs from the last reading of one day to the first of a later day. So the first and last
    times of each day are enough, for the sensor and for its station.
    """
    day = utc_date("last_updated").alias("day")
    known = small_side(sensors.select("sensor_id", "location_id", "parameter"))
    by_sensor = (readings.where(F.col("sensor_id").isNotNull() & F.col("value").isNotNull()
                                & F.col("last_updated").isNotNull())
                 .groupBy("sensor_id", day)
                 .agg(F.min("last_updated").alias("first"), F.max("last_updated").alias("last"))
                 .join(known, "sensor_id", "left"))

    next_day = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("day"))
    length = F.unix_micros("first_after") - F.unix_micros("last_before")
    gaps = (by_sensor.select("sensor_id", "location_id", "parameter", "day", F.col("last").alias("last_before"),
                             next_day.alias("first_after"))
            .where(length > 24 * HOUR))

    by_station = (by_sensor.where(F.col("location_id").isNotNull()).groupBy("location_id", "day")
                  .agg(F.min("first").alias("first"), F.max("last").alias("station_last")))
    station_next = F.lead("first").over(Window.partitionBy("location_id").orderBy("day"))
    station_days = by_station.select("location_id", "day", "station_last", station_next.alias("station_next"))
    silent = (F.col("station_last") == F.col("last_before")) & (F.col("station_next") == F.col("first_after"))
    return gaps.join(station_days, ["location_id", "day"], "left").select(
        "sensor_id", "location_id", "parameter", "last_before", "first_after",
        (length / HOUR).alias("hours"), silent.alias("whole_station"))
