"""The readings mart: projection, rejects, the NULL-aware key anti-join,
in-batch deduplication, keyed upsert, replacing days, and the loads that write them.

The mart holds one row per reading with the intended key
``(location_id, parameter, last_updated)``; the key is not enforced. It is a
versioned table (see ``aerolake.sources.versions``), laid out by ``reading_date``,
the UTC date of ``last_updated``.

Every load stores its rows first and then publishes them with one new version.
A load stopped at any point leaves the mart as it was, a reader never sees
part of one, and running it again gives what one complete load gives.
Rows are rebalanced by reading date before the write: adaptive execution packs
small dates into one task and splits a large date into several, so each date
gets few, well-sized files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import parse_utc_instant, utc_date
from aerolake.plans.materialize import materialize, stored_rows
from aerolake.sources import versions
from aerolake.sources.versions import path_exists

MART_COLUMNS = (
    "run_date", "location_id", "location_name", "city", "country", "parameter",
    "value", "unit", "last_updated", "reading_date",
)
MART_SCHEMA = ("run_date date, location_id long, location_name string, city string, country string, "
               "parameter string, value double, unit string, last_updated timestamp, reading_date date")
KEY = ("location_id", "parameter", "last_updated")
# Arrival order of a reading: landing time, file name, position in results.
ARRIVAL = ("landed_at", "snapshot_name", "position")
REJECT_COLUMNS = ("location_id", "sensor_id", "value", "last_updated", "reason")
STORED_REJECTS = (*REJECT_COLUMNS, *ARRIVAL)


def _date_lit(run_date: dt.date | str | Column) -> Column:
    if isinstance(run_date, Column):
        return run_date.cast("date")
    return F.lit(str(run_date)).cast("date")


def mart_projection(staged: DataFrame, run_date, keep: Sequence[str] = ()) -> DataFrame:
    """Staged readings as mart rows stamped with ``run_date``.

    ``reading_date`` is the UTC date of ``last_updated`` (NULL when it is
    NULL). Columns listed in ``keep`` (arrival, sensor id) follow the mart's.
    """
    return staged.select(
        _date_lit(run_date).alias("run_date"),
        "location_id", "location_name", "city", "country", "parameter",
        "value", "unit", "last_updated",
        utc_date("last_updated").alias("reading_date"),
        *keep,
    )


def has_key(df: DataFrame) -> Column:
    """True when a row may enter the mart: its station and time are known."""
    return F.col("location_id").isNotNull() & F.col("last_updated").isNotNull()


def null_key_rejects(staged: DataFrame) -> DataFrame:
    """Rows that cannot enter the mart, with the reason why.

    ``no_station`` when location_id is NULL, else ``no_time``. A NULL
    parameter is not a reason to reject.
    """
    reason = F.when(F.col("location_id").isNull(), F.lit("no_station")).otherwise(F.lit("no_time"))
    return staged.where(~has_key(staged)).withColumn("reason", reason)


def blocking_condition(batch: DataFrame, stored: DataFrame) -> Column:
    """The SQL ``NOT IN`` test of a batch key against one stored key.

    Equal station and time, and equal parameter or a NULL parameter on
    either side. The two equalities make it an equi-join; the parameter test
    is a residual condition evaluated inside each key group.
    """
    return ((batch["location_id"] == stored["_s_location_id"])
            & (batch["last_updated"] == stored["_s_last_updated"])
            & ((batch["parameter"] == stored["_s_parameter"])
               | batch["parameter"].isNull() | stored["_s_parameter"].isNull()))


def time_range(df: DataFrame) -> tuple[int | None, int | None]:
    """First and last ``last_updated`` in microseconds since 1970, which no time zone changes."""
    return tuple(df.agg(F.unix_micros(F.min("last_updated")), F.unix_micros(F.max("last_updated"))).first())


def within(bounds: tuple[int | None, int | None]) -> Column:
    """Whether ``last_updated`` lies in a time range; never, if the range is empty."""
    lo, hi = bounds
    if lo is None:
        return F.lit(False)
    return F.col("last_updated").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))


def stored_keys(stored: DataFrame, batch: DataFrame | None = None,
                bounds: tuple | None = None) -> DataFrame:
    """Stored keys that can block a batch row, repeated ones included.

    Rows without a station or time block nothing and are dropped. When a
    batch is given, the stored mart is first cut to the time range of the
    batch: a literal range on ``last_updated`` that Parquet evaluates against
    file and row-group statistics, so stored files of other days are skipped
    (the mart is laid out by reading date). The stored ``reading_date`` is
    not trusted for this, since a stored row may carry a NULL or stale one.
    ``bounds`` gives the batch's :func:`time_range` when it is already known.
    """
    s = stored.where(F.col("location_id").isNotNull() & F.col("last_updated").isNotNull())
    if batch is not None:
        s = s.where(within(bounds or time_range(batch)))
    return s.select(
        F.col("location_id").alias("_s_location_id"),
        F.col("parameter").alias("_s_parameter"),
        F.col("last_updated").alias("_s_last_updated"),
    )


def unseen_readings(batch: DataFrame, stored: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """Batch rows whose key is definitely absent from ``stored``.

    All copies of an unseen key are returned; batch rows do not block each
    other. Expects batch rows with a station and time.
    """
    keys = stored_keys(stored, batch, bounds)
    return batch.join(keys, blocking_condition(batch, keys), "left_anti")


def seen_readings(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows that ``unseen_readings`` leaves out."""
    keys = stored_keys(stored, batch)
    return batch.join(keys, blocking_condition(batch, keys), "left_semi")


def dedupe_key(earliest: bool = True) -> list[Column]:
    """Grouping columns of in-batch deduplication.

    The mart key, plus the sensor id when the parameter is NULL, so readings
    of two unknown sensors at one station and time stay apart.
    """
    return [F.col("location_id"), F.col("parameter"), F.col("last_updated"),
            F.when(F.col("parameter").isNull(), F.col("sensor_id")).alias("_sensor_key")]


def first_arrival(df: DataFrame, group: Sequence[Column], payload: Sequence[str],
                  latest: bool = False) -> DataFrame:
    """One row per group: the earliest (or latest) by arrival order.

    A ``min_by``/``max_by`` aggregate over the arrival struct, so Spark
    combines partially before the shuffle and a hot key costs one row per
    task, not a sorted window.
    """
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    row = F.struct(*[F.col(c) for c in payload])
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return (df.groupBy(*group).agg(pick.alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in payload]))


def dedupe_readings(staged: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Staged rows with a station and time, one per dedupe key, earliest arrival.

    ``staged`` must carry the arrival columns and ``sensor_id``.
    """
    return first_arrival(staged.where(has_key(staged)), dedupe_key(), payload)


def latest_per_key(batch: DataFrame, payload: Sequence[str]) -> DataFrame:
    """One row per mart key (NULL equal to NULL), latest arrival wins."""
    return first_arrival(batch, [F.col(c) for c in KEY], payload, latest=True)


# ---------------------------------------------------------------- storage


def mart_exists(spark: SparkSession, path: str) -> bool:
    return versions.current_version(spark, path) is not None


def read_mart(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The stored mart in its column order, as of a version or as it is now."""
    return versions.read_version(spark, path, MART_SCHEMA, version).select(*MART_COLUMNS)


def _store_rows(df: DataFrame, path: str) -> list[str]:
    return versions.store(df.select(*MART_COLUMNS).hint("rebalance", "reading_date"), path, "reading_date")


def write_mart(df: DataFrame, path: str, mode: str) -> None:
    """Add rows to the mart (``append``), or make them all of it (``overwrite``)."""
    spark = df.sparkSession
    before = versions.folders_of(spark, path) if mode == "append" else []
    versions.publish(spark, path, before + _store_rows(df, path))


def _place(folder: str) -> tuple[str, dt.date | None]:
    """Write and reading date of the rows in a data folder."""
    load, day = (part.split("=", 1)[1] for part in folder.split("/"))
    return load, None if day.startswith("__HIVE") else dt.date.fromisoformat(day)


def _rewrite(spark: SparkSession, path: str, touched: Callable[[DataFrame], DataFrame],
             kept: Callable[[DataFrame], DataFrame], new: DataFrame) -> None:
    """Replace stored rows by ``new``, rewriting only the data folders that hold such rows.

    ``touched`` picks the rows to be replaced, ``kept`` those that stay. A row is found wherever
    it is stored, whatever its ``reading_date`` says.
    """
    before = versions.folders_of(spark, path)
    stored = versions.read_folders(spark, path, before, MART_SCHEMA)
    # One row for each data folder at most.
    places = {(r[versions.LOAD], r.reading_date)
              for r in touched(stored).select(versions.LOAD, "reading_date").distinct().collect()}

    affected = [f for f in before if _place(f) in places]
    rest = kept(versions.read_folders(spark, path, affected, MART_SCHEMA))
    rows = rest.select(*MART_COLUMNS).unionByName(new.select(*MART_COLUMNS))
    versions.publish(spark, path, [f for f in before if f not in set(affected)] + _store_rows(rows, path))


def write_rejects(rejects: DataFrame, path: str | None) -> None:
    """Add to the stored rejects those rows that they do not hold yet.

    A reject is known by its document and place there, so loading a batch again adds
    nothing, while equal readings of two documents both stay."""
    if path is None:
        return
    rejects = rejects.select(*STORED_REJECTS)
    if path_exists(rejects.sparkSession, f"{path.rstrip('/')}/_SUCCESS"):
        rejects = rejects.exceptAll(rejects.sparkSession.read.schema(rejects.schema).parquet(path))
    rejects.write.mode("append").parquet(path)


@dataclass
class LoadResult:
    """What one load did, with the mart path it wrote."""
    mart_path: str
    created: bool


def load_mart(spark: SparkSession, staged: DataFrame, mart_path: str, run_date,
              rejects_path: str | None = None, dedupe: bool = False,
              full_refresh: bool = False) -> LoadResult:
    """Incremental load of staged readings into the mart at ``mart_path``.

    Rows with no station or time go to ``rejects_path``. When the mart is
    absent, or ``full_refresh`` is set, it is (re)built from every accepted
    row. Otherwise only rows whose key is not yet stored are appended; stored
    rows are never changed. With ``dedupe`` the batch is first reduced to its
    earliest arrival per key. ``staged`` needs the arrival columns, by which rejects
    are known, too. Reloading the same batch appends nothing, and a stopped load can
    simply be run again.
    """
    batch = mart_projection(staged, run_date, ("sensor_id", *ARRIVAL))
    if not dedupe:  # only rejects are told apart by where they came from
        batch = batch.withColumns({c: F.when(~has_key(batch), F.col(c)) for c in ("sensor_id", *ARRIVAL)})
    batch = stored_rows(batch)
    write_rejects(null_key_rejects(batch), rejects_path)
    return load_projected(spark, batch, mart_path, dedupe, full_refresh)


def load_projected(spark: SparkSession, batch: DataFrame, mart_path: str,
                   dedupe: bool = False, full_refresh: bool = False,
                   bounds: tuple | None = None) -> LoadResult:
    """The load step of ``load_mart`` for a batch already projected to mart
    columns (plus ``sensor_id`` and, with ``dedupe``, the arrival columns).
    Rows without a station or time are skipped here. ``bounds`` is the
    batch's (min, max) time when known."""
    complete = accepted = batch.where(has_key(batch))
    if dedupe:
        accepted = dedupe_readings(accepted, MART_COLUMNS)
    if full_refresh or not mart_exists(spark, mart_path):
        write_mart(accepted, mart_path, "overwrite")
        return LoadResult(mart_path, True)
    stored = read_mart(spark, mart_path)
    # Deduplication keeps every time, so the range is found without doing it twice.
    bounds = bounds or time_range(complete)
    write_mart(unseen_readings(accepted.select(*MART_COLUMNS), stored, bounds), mart_path,
               "append")
    return LoadResult(mart_path, False)


def load_counts(staged: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    """One row: staged, rejected, skipped and appended counts of a load.

    Every batch row is tagged once (rejected, appended or skipped) and the
    tags are counted in one aggregate; repeated rows count each time.
    """
    batch = stored_rows(mart_projection(staged, run_date))
    accepted = batch.where(has_key(batch))
    tagged = (batch.where(~has_key(batch)).select(F.lit("rejected").alias("tag"))
              .unionByName(unseen_readings(accepted, stored).select(F.lit("appended").alias("tag")))
              .unionByName(seen_readings(accepted, stored).select(F.lit("skipped").alias("tag"))))
    counts = tagged.groupBy().agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("tag") == "rejected").alias("rejected"),
        F.count_if(F.col("tag") == "skipped").alias("skipped"),
        F.count_if(F.col("tag") == "appended").alias("appended"))
    return counts.select(_date_lit(run_date).alias("run_date"), "staged", "rejected",
                         "skipped", "appended")


def upsert_mart(spark: SparkSession, staged: DataFrame, mart_path: str, run_date,
                rejects_path: str | None = None) -> None:
    """Keyed upsert: batch rows replace stored rows with the same key.

    The batch is reduced to its latest arrival per key (NULL equal to NULL).
    Only stored rows in the batch's time range are compared with it, and only the
    data folders that hold a replaced row are rewritten.
    """
    batch = stored_rows(mart_projection(staged, run_date, ("sensor_id", *ARRIVAL)))
    write_rejects(null_key_rejects(batch), rejects_path)
    reduced = stored_rows(latest_per_key(batch.where(has_key(batch)), MART_COLUMNS))
    if not mart_exists(spark, mart_path):
        write_mart(reduced, mart_path, "overwrite")
        return
    keys, bounds = reduced.select(*[F.col(c).alias(f"_b_{c}") for c in KEY]), time_range(reduced)

    def compare(how: str) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: rows.join(keys, [rows[c].eqNullSafe(keys[f"_b_{c}"]) for c in KEY], how)

    _rewrite(spark, mart_path, lambda stored: compare("left_semi")(stored.where(within(bounds))),
             compare("left_anti"), reduced)


def backfill_days(spark: SparkSession, staged: DataFrame, mart_path: str, first: dt.date, last: dt.date,
                  run_date) -> None:
    """Replace the mart's readings of the days ``first`` to ``last`` by those of ``staged``.

    A row's day is the UTC date of its ``last_updated``. All stored rows of these days go, also
    those that no document reports any more. In their place come the staged readings of
    these days, one per dedupe key, the earliest arrival. Other stored rows stay as they are. Running it again
    gives the same mart.
    """
    def inside(rows: DataFrame) -> Column:
        return F.coalesce(utc_date(rows["last_updated"]).between(F.lit(first), F.lit(last)), F.lit(False))

    # A range of times, not of dates, lets Parquet skip files of other days.
    bounds = tuple(int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + more
                   for d, more in ((first, 0), (last, 86_400_000_000 - 1)))
    batch = mart_projection(staged.where(within(bounds)), run_date, ("sensor_id", *ARRIVAL))
    new = dedupe_readings(batch, MART_COLUMNS)
    if not mart_exists(spark, mart_path):
        write_mart(new, mart_path, "overwrite")
        return
    _rewrite(spark, mart_path, lambda stored: stored.where(within(bounds)), lambda rows: rows.where(~inside(rows)), new)


def repair_mart(spark: SparkSession, mart_path: str, removed_path: str) -> None:
    """Remove readings that earlier loads stored repeatedly, and correct wrong reading dates.

    Of rows with the same complete key the one with the earliest run date stays, since loads never
    replace a stored reading. Rows with a NULL in the key all stay, as their sensors can't be told
    apart. The removed rows go to ``removed_path``, a new folder, as they were stored. Only data folders that hold a
    removed row or a wrong date are rewritten, and the mart changes in one step. Repairing again changes nothing.
    """
    before = versions.folders_of(spark, mart_path)
    # All columns take part in the order, so that the same row stays however often this is computed.
    copies = Window.partitionBy(*KEY).orderBy("run_date", *MART_COLUMNS[1:], versions.LOAD)
    complete = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("x")) for c in KEY]) == ""
    judged = (versions.read_folders(spark, mart_path, before, MART_SCHEMA)
              .withColumn("extra", complete & (F.row_number().over(copies) > 1))
              .withColumn("right_date", utc_date("last_updated")))
    faulty = F.col("extra") | ~F.col("reading_date").eqNullSafe(F.col("right_date"))
    # One row for each data folder at most.
    places = materialize(judged.where(faulty).select(versions.LOAD, "reading_date").distinct())
    judged.where("extra").select(*MART_COLUMNS).write.parquet(removed_path)
    here = judged.join(F.broadcast(places.select(F.col(versions.LOAD).alias("l"), F.col("reading_date").alias("d"))),
                       (F.col(versions.LOAD) == F.col("l")) & F.col("reading_date").eqNullSafe(F.col("d")), "left_semi")
    repaired = here.where(~F.col("extra")).withColumn("reading_date", F.col("right_date"))
    affected = {(r[versions.LOAD], r.reading_date) for r in places.collect()}
    if affected:
        versions.publish(spark, mart_path, [f for f in before if _place(f) not in affected] + _store_rows(repaired, mart_path))


def latest_stored_values(mart: DataFrame) -> DataFrame:
    """Latest stored value of each parameter at each station.

    Per (location_id, parameter): the greatest last_updated, how many rows
    carry it, and value and run_date from one of them (greatest run_date,
    then greatest value, NULL value last). Both steps are map-side-combined
    aggregates.
    """
    clean = mart.where(F.col("location_id").isNotNull() & F.col("parameter").isNotNull()
                       & F.col("last_updated").isNotNull())
    g = ["location_id", "parameter"]
    top = clean.groupBy(*g).agg(F.max("last_updated").alias("last_updated"))
    at_top = clean.join(top, [*g, "last_updated"], "left_semi")
    # value NULLs sort below every number inside the ordering struct
    order = F.struct(F.col("run_date"), F.col("value").isNotNull(), F.col("value"))
    return (at_top.groupBy(*g, "last_updated")
            .agg(F.max_by(F.struct("value", "run_date"), order).alias("_r"),
                 F.count(F.lit(1)).alias("n_latest"))
            .select(*g, "last_updated", F.col("_r.value").alias("value"),
                    F.col("_r.run_date").alias("run_date"), "n_latest"))


def rows_of_daily_loads(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that one load per ``load_day``, in order of days, appends to ``stored``.

    Whether a row is unseen depends only on the keys of its station and time, and on the first day that reports
    each. So all days are judged in one pass over the distinct keys, however often each is reported. A reading enters
    on the first day that reports it. A NULL parameter enters only where nothing is stored yet, so on the first
    day of its station and time, and from then on blocks all others. Rows of the same day do not block each other.
    """
    rows = batch.where(has_key(batch) & F.col("load_day").isNotNull())
    keys = (rows.select(*KEY, "load_day", F.lit(False).alias("stored"))
            .unionByName(stored.where(has_key(stored)).select(*KEY, F.lit(True).alias("stored")), allowMissingColumns=True)
            .groupBy(*KEY).agg(F.min("load_day").alias("first"), F.max("stored").alias("stored")))
    place = Window.partitionBy("location_id", "last_updated")
    unnamed = F.col("parameter").isNull()
    judged = (keys
              .withColumn("place_known", F.max("stored").over(place))
              .withColumn("closed", F.max(F.col("stored") & unnamed).over(place))
              .withColumn("place_first", F.min("first").over(place))
              .withColumn("unnamed_first", F.min(F.when(unnamed, F.col("first"))).over(place)))
    opening = F.col("first") == F.col("place_first")
    closed_later = ~F.col("place_known") & F.coalesce(F.col("unnamed_first") == F.col("place_first"), F.lit(False))
    enters = F.when(unnamed, ~F.col("place_known") & opening).otherwise(~F.col("stored") & (opening | ~closed_later))
    # Stored first, so that the join knows their size and leaves the rows in place if they are few.
    entering = stored_rows(judged.where(~F.col("closed") & enters).select(*[F.col(c).alias(f"_e_{c}") for c in KEY], "first"))
    return rows.join(entering, [rows["load_day"] == entering["first"],
                                *[rows[c].eqNullSafe(entering[f"_e_{c}"]) for c in KEY]], "left_semi")


def replay_daily_loads(spark: SparkSession, snapshots: DataFrame, stations: DataFrame,
                       sensors: DataFrame, mart_path: str, by_day_path: str,
                       rejects_path: str | None = None) -> list[dt.date]:
    """Run one incremental load per UTC landing day, oldest first.

    Day d's readings are loaded with run date d against the mart as the
    previous day left it, exactly as the daily schedule would have done.
    The documents are staged and projected (run date = landing day) in one
    pass and written by landing day, and the rejects are written once. What each
    load appends is found and stored for all days together (see :func:`rows_of_daily_loads`).
    Then every day's load is published as a version of its own, in order. A replay
    stopped between two days can be run again. Returns the days loaded.
    """
    from aerolake.operators.staging import stage_readings

    day = F.to_date("landed_at")
    staged = stage_readings(snapshots, stations, sensors, keep_arrival=True)
    projected = mart_projection(staged.withColumn("load_day", day), day,
                                ("sensor_id", "load_day", *ARRIVAL))
    projected.write.mode("overwrite").partitionBy("load_day").parquet(by_day_path)
    laid_out = spark.read.schema(projected.schema).parquet(by_day_path)
    write_rejects(null_key_rejects(laid_out), rejects_path)
    # One row per calendar day.
    days = sorted(r.load_day for r in laid_out.where(has_key(laid_out) & F.col("load_day").isNotNull())
                  .select("load_day").distinct().collect())

    appended = rows_of_daily_loads(laid_out.select(*MART_COLUMNS, "load_day"), read_mart(spark, mart_path))
    parts = versions.store_each(appended.hint("rebalance", "load_day", "reading_date"), mart_path, "load_day", "reading_date")
    versions.publish_each(spark, mart_path, [parts.get(str(d), []) for d in days])
    return days


def daily_load_counts(snapshots: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What each load of a daily replay did, by landing day.

    ``before`` and ``after`` are the mart around :func:`replay_daily_loads`. Loads only add rows, stamped with their
    day, so the growth of a day's rows is what its load appended. Days whose documents hold
    no readings have counts of 0.
    """
    day = utc_date("landed_at").alias("run_date")
    size = F.coalesce(F.size("results"), F.lit(0))
    rejected = F.filter("results", lambda r: r["locationsId"].isNull() | parse_utc_instant(r["datetime"]["utc"]).isNull())
    landed = snapshots.groupBy(day).agg(
        F.sum(F.greatest(size, F.lit(0)).cast("long")).alias("staged"),
        F.sum(F.greatest(F.coalesce(F.size(rejected), F.lit(0)), F.lit(0)).cast("long")).alias("rejected"))
    growth = (after.select("run_date", F.lit(1).alias("n")).unionByName(before.select("run_date", F.lit(-1).alias("n")))
              .groupBy("run_date").agg(F.sum("n").alias("appended")))
    appended = F.coalesce("appended", F.lit(0))
    return landed.join(growth, "run_date", "left").select(
        "run_date", "staged", "rejected", (F.col("staged") - F.col("rejected") - appended).alias("skipped"),
        appended.alias("appended"))
