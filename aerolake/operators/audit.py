"""Comparing the stored mart with what the landed documents say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import utc_date
from aerolake.operators.mart import KEY, has_key
from aerolake.operators.staging import explode_readings
from aerolake.plans.broadcast import small_side


def reconcile(snapshots: DataFrame, sensors: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC day, how many reading keys agree between documents and mart.

    Each distinct key with a station and time counts once: ``missing`` (in
    documents only), ``orphaned`` (in the mart only), ``changed`` (in both, but some stored value is in
    none of its documents) or ``same``. ``repeated`` counts keys stored more than once. NULL
    equals NULL, and NaN equals NaN.

    Both sides go through one aggregate, first by key and value, so that a
    document landed many times shrinks to one row in each task.
    """
    parameters = small_side(sensors.select("sensor_id", "parameter"))
    landed = explode_readings(snapshots).join(parameters, "sensor_id", "left")
    sides = [df.where(has_key(df)).select(*KEY, "value", F.lit(copies).cast("long").alias("copies"))
             for df, copies in ((landed, 0), (stored, 1))]
    by_value = (sides[0].unionByName(sides[1]).groupBy(*KEY, "value")
                .agg(F.sum("copies").alias("stored"), (F.min("copies") == 0).alias("landed")))
    by_key = by_value.groupBy(*KEY).agg(
        F.sum("stored").alias("stored"), F.max("landed").alias("landed"), F.min("landed").alias("all_landed"))
    count = {"missing": "stored = 0", "orphaned": "not landed", "changed": "stored > 0 and landed and not all_landed",
             "same": "stored > 0 and all_landed", "repeated": "stored > 1"}
    return by_key.groupBy(utc_date("last_updated").alias("reading_date")).agg(
        *[F.count_if(F.expr(condition)).alias(name) for name, condition in count.items()])
