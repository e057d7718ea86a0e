"""Data-quality checks on staged readings and on the stored tables.

Each check returns its violations as a DataFrame and passes when that is
empty. Suites count failures of many checks in one scan: row-level checks
become ``count_if`` terms of a single aggregate, and value-set checks count
distinct offending values, so a suite reads its input once per family
instead of once per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns the staging model declares NOT NULL, in declaration order.
NOT_NULL_COLUMNS = ("location_id", "location_name", "city", "country", "parameter",
                    "unit", "last_updated")
# Accepted country codes as declared.
ACCEPTED_COUNTRIES = ("GR",)
# Accepted parameter codes as declared (lower case, no dots).
ACCEPTED_PARAMETERS = ("pm25", "pm10", "o3", "no2", "so2", "co")
# Inclusive range of a plausible reading value.
VALUE_RANGE = (0.0, 5000.0)


def _status(failures: Column) -> Column:
    return F.when(failures.isNull(), F.lit("error")).when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def repeated_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Uniqueness: one row per non-NULL value combination found more than once."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return (df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def null_counts(df: DataFrame, cols: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Not-null: NULL count and status per column, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return (counts.unpivot([], list(cols), "column_name", "null_rows")
            .withColumn("null_rows", F.col("null_rows").cast("long"))
            .withColumn("status", _status(F.col("null_rows"))))


def rejected_values(df: DataFrame, col: str, accepted: Sequence[str],
                    normalize=None) -> DataFrame:
    """Accepted values: one row per distinct non-NULL value outside the list.

    ``normalize`` maps the column to the form compared with the list; the
    raw value is what is reported.
    """
    c = F.col(col)
    form = normalize(c) if normalize else c
    return (df.where(c.isNotNull() & ~form.isin(list(accepted)))
            .groupBy(c).agg(F.count(F.lit(1)).alias("n_rows")))


def normalized_parameter(c: Column) -> Column:
    """Parameter lower-cased with every '.' removed; other characters stay."""
    return F.replace(F.lower(c), F.lit("."), F.lit(""))


def out_of_range(df: DataFrame, col: str = "value", bounds=VALUE_RANGE) -> Column:
    """True for a value outside the inclusive range or NaN; NULL passes."""
    v = F.col(col)
    return v.isNotNull() & (F.isnan(v) | (v < F.lit(bounds[0])) | (v > F.lit(bounds[1])))


def dimension_key_problems(stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Dimension keys that are NULL or repeated, with their counts."""
    def bad(df, name, key):
        return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
                .select(F.lit(name).alias("dimension"), "key_value", "n_rows"))
    return bad(stations, "stations", "location_id").unionByName(bad(sensors, "sensors", "sensor_id"))


def range_check_on_text(df: DataFrame, col: str = "parameter", bounds=VALUE_RANGE) -> DataFrame:
    """The declared ``between`` check applied to a column as declared.

    When the column is text, comparing it with numbers is a type error. The
    check reports that as status 'error' with NULL failures instead of
    stopping the suite; a numeric column is checked normally.
    """
    dtype = dict(df.dtypes)[col]
    name = f"between_{col}"
    if dtype == "string":
        msg = (f"type mismatch: column '{col}' is {dtype}, cannot be compared "
               f"with numeric bounds {bounds[0]:g} and {bounds[1]:g}")
        return df.sparkSession.createDataFrame(
            [(name, "error", None, msg)],
            "check_name string, status string, failures bigint, message string")
    failures = df.agg(F.count_if(out_of_range(df, col, bounds)).alias("failures"))
    return failures.select(F.lit(name).alias("check_name"), _status(F.col("failures")).alias("status"),
                           "failures", F.lit(None).cast("string").alias("message"))


def declared_suite(staged: DataFrame) -> DataFrame:
    """The eleven declared checks: check_name, column_name, failures, status.

    Uniqueness counts repeated station ids; not-null counts NULL rows; the
    accepted-values checks count distinct bad values. The range check on the
    text parameter column is a type error and reports status 'error'.

    The readings are scanned once. They shrink to one row per station, country and
    parameter, which holds all that the checks ask for.
    """
    nulls = [f"not_null_{c}" for c in NOT_NULL_COLUMNS]
    kinds = (staged.groupBy("location_id", "country", "parameter")
             .agg(F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS])
             .withColumn("of_station", F.sum("n").over(Window.partitionBy("location_id"))))

    def distinct_bad(col: str, is_bad: Column) -> Column:
        return F.count_distinct(F.when(is_bad, F.col(col)))
    counts = kinds.agg(
        distinct_bad("location_id", F.col("of_station") > 1).alias("unique_location_id"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in nulls],
        distinct_bad("country", ~F.col("country").isin(*ACCEPTED_COUNTRIES)).alias("accepted_values_country"),
        distinct_bad("parameter", ~F.col("parameter").isin(*ACCEPTED_PARAMETERS)).alias("accepted_values_parameter"))
    results = counts.unpivot([], counts.columns, "check_name", "failures")
    between = range_check_on_text(staged).select("check_name", "failures")
    column = F.regexp_extract("check_name", r"^(unique|not_null|accepted_values|between)_(.+)$", 2)
    return results.unionByName(between).select(
        "check_name", column.alias("column_name"), F.col("failures").cast("long").alias("failures"),
        _status(F.col("failures")).alias("status"))


def corrected_suite(readings: DataFrame) -> DataFrame:
    """The corrected checks on deduplicated, enriched readings.

    Uniqueness on the whole mart key, not-null on the declared columns,
    accepted country, accepted parameter after normalising, and the range
    on the reading value (NaN fails, NULL passes).
    """
    row_level = readings.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS],
        F.count_if(out_of_range(readings)).alias("between_value"))
    names = [f"not_null_{c}" for c in NOT_NULL_COLUMNS] + ["between_value"]
    row_level = row_level.unpivot([], names, "check_name", "failures")
    unique = repeated_values(readings, ["location_id", "parameter", "last_updated"]) \
        .agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("unique_mart_key").alias("check_name"), "failures")
    country = rejected_values(readings, "country", ACCEPTED_COUNTRIES) \
        .agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("accepted_values_country").alias("check_name"), "failures")
    parameter = rejected_values(readings, "parameter", ACCEPTED_PARAMETERS, normalized_parameter) \
        .agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("accepted_values_parameter_normalized").alias("check_name"), "failures")
    return (unique.unionByName(row_level).unionByName(country).unionByName(parameter)
            .select("check_name", F.col("failures").cast("long").alias("failures"),
                    _status(F.col("failures")).alias("status")))


def row_check_counts(staged: DataFrame) -> DataFrame:
    """Running-count form of the row-level checks: not-null per column and
    value out of range; one aggregate, so it also runs on a stream."""
    agg = staged.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS],
        F.count_if(out_of_range(staged)).alias("value_out_of_range"))
    names = [f"not_null_{c}" for c in NOT_NULL_COLUMNS] + ["value_out_of_range"]
    return agg.unpivot([], names, "check_name", "failures").select(
        "check_name", F.col("failures").cast("long").alias("failures"))
