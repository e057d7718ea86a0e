"""Figures that air-quality limits are stated in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import utc_date
from aerolake.operators.quality import VALUE_RANGE
from aerolake.plans.broadcast import small_side

HOUR = 3_600_000_000  # microseconds
# WHO guideline levels for the mean of 24 hours, in µg/m³.
DAILY_LIMITS = {"PM2.5": 15.0, "PM10": 45.0, "NO2": 25.0, "SO2": 40.0, "CO": 4000.0}
# µg/m³ of one ppb of each gas.
MICROGRAMS_PER_PPB = {"NO2": 1.91, "SO2": 2.66, "CO": 1.16}


def peak_running_means(readings: DataFrame, hours: int = 8, least_values: int = 6) -> DataFrame:
    """Highest running mean of each day, by station and pollutant.

    ``readings`` has one row per ``location_id``, ``parameter`` and ``last_updated``. Values
    outside the declared range, and rows without a parameter, are left out. The mean at
    a time covers the values of the ``hours`` before it, itself included; with fewer
    than ``least_values`` values it does not count. Returns ``location_id``, ``parameter``, ``day``,
    ``peak_mean`` and ``n_means``, the means that count, for days that have any.

    Each day of a station is a window of its own. The last hours of a day are given to
    the next day as well, so means reach back over midnight and a long history is
    still split by day.
    """
    time, day = F.unix_micros("last_updated"), utc_date("last_updated")
    used = readings.where(F.col("parameter").isNotNull() & F.col("value").between(*VALUE_RANGE))
    next_day = utc_date(F.timestamp_micros(time + hours * HOUR - 1))
    spans = used.select("location_id", "parameter", "value", time.alias("time"), day.alias("own_day"),
                        F.explode(F.sequence(day, next_day)).alias("day"))
    before = (Window.partitionBy("location_id", "parameter", "day").orderBy("time")
              .rangeBetween(-hours * HOUR + 1, Window.currentRow))
    means = (spans.withColumn("mean", F.avg("value").over(before)).withColumn("n", F.count("value").over(before))
             .where((F.col("own_day") == F.col("day")) & (F.col("n") >= least_values)))
    return means.groupBy("location_id", "parameter", "day").agg(
        F.max("mean").alias("peak_mean"), F.count("*").alias("n_means"))


def _looked_up(values: dict[str, float], key: str) -> Column:
    """The number that belongs to a text column; NULL for other texts."""
    return F.coalesce(*[F.when(F.col(key) == k, F.lit(v)) for k, v in values.items()])


def limit_exceedances(readings: DataFrame) -> DataFrame:
    """Days whose mean is above the guideline level, by station and pollutant.

    ``readings`` has one row per ``location_id``, ``parameter`` and ``last_updated``, with ``value`` and ``unit``.
    Gases in ppb or ppm are converted. Values outside the declared range, and units that
    can't be converted, are left out. Stations that never exceed a limit stay, with 0.
    """
    per_ppb = _looked_up(MICROGRAMS_PER_PPB, "parameter")
    factor = (F.when(F.col("unit") == "µg/m³", F.lit(1.0)).when(F.col("unit") == "ppb", per_ppb)
              .when(F.col("unit") == "ppm", per_ppb * 1000))
    limit = _looked_up(DAILY_LIMITS, "parameter")
    days = (readings.where(F.col("value").between(*VALUE_RANGE) & limit.isNotNull() & factor.isNotNull())
            .groupBy("location_id", "parameter", utc_date("last_updated").alias("day"))
            .agg(F.avg(F.col("value") * factor).alias("mean")))
    # The margin keeps rounding in the mean from deciding.
    return days.groupBy("location_id", "parameter").agg(
        F.count("*").alias("days"), F.count_if(F.col("mean") > limit + 1e-6).alias("exceeded"),
        F.max("mean").alias("highest_mean"))


def particle_conflicts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """How often a station reports more PM2.5 than PM10, of which PM2.5 is a part.

    ``readings`` has one row per ``location_id``, ``parameter`` and ``last_updated``, so one aggregate brings the
    two values of a moment together. They are compared if both lie in the declared range and have the same
    unit, or none. Stations with such pairs stay even without a conflict.
    """
    def reading(parameter: str) -> Column:
        return F.max(F.when(F.col("parameter") == parameter, F.struct("value", "unit")))

    pairs = (readings.where(F.col("parameter").isin("PM2.5", "PM10") & F.col("value").between(*VALUE_RANGE))
             .groupBy("location_id", "last_updated").agg(reading("PM2.5").alias("fine"), reading("PM10").alias("all"))
             .where(F.col("fine").isNotNull() & F.col("all").isNotNull()
                    & F.col("fine.unit").eqNullSafe(F.col("all.unit"))))
    counts = pairs.groupBy("location_id").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("fine.value") > F.col("all.value")).alias("conflicts"))
    return (counts.join(small_side(stations.select("location_id", "location_name")), "location_id", "left")
            .select("location_id", "location_name", "pairs", "conflicts",
                    (F.col("conflicts") / F.col("pairs")).alias("share")))
