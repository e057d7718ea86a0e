"""Jobs over a folder of stored tables.

Each job takes ``(spark, base_dir)``, reads whole tables from ``base_dir`` and
returns the DataFrame of one dataset. Jobs that write (mart loads, landing,
compaction, reports) write into a fresh folder under the session's work area
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import arrival, audit, dimensions, exposure, mart, outages, quality, reports, staging
from aerolake.plans.workspace import work_area
from aerolake.sources import landing, versions
from aerolake.sources import tables as T

# Load day of the next daily run after the stored period.
NEXT_LOAD_DATE = dt.date(2026, 6, 1)
# Days that the backfill replaces, both included.
BACKFILL_DAYS = (dt.date(2026, 3, 10), dt.date(2026, 3, 16))
# Day at whose start stations are tested for recent readings.
OUTAGE_DATE = dt.date(2026, 5, 30)
# City whose snapshots the single-city scan selects.
DEFAULT_CITY_SLUG = "veltmoor"
# Cities of the no-data report: one with snapshots and one without.
DEFAULT_REPORT_SLUGS = ("veltmoor", "nowhereton")


# ------------------------------------------------------------ staging


def staged(spark: SparkSession, base_dir: str, keep_arrival: bool = False) -> DataFrame:
    return staging.stage_readings(T.snapshots(spark, base_dir), T.stations(spark, base_dir),
                                  T.sensors(spark, base_dir), keep_arrival=keep_arrival)


def flatten_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.flatten_readings(T.snapshots(spark, base_dir))


def stage_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged readings, also defined as the view ``staged_readings``, which follows the stored tables."""
    T.prepare_session(spark)
    raw, stations, sensors = (f"parquet.`{base_dir.rstrip('/')}/{t}.parquet`" for t in ("snapshots", "stations", "sensors"))
    staging.create_staging_view(spark, "staged_readings", raw, stations, sensors)
    return staged(spark, base_dir)


def enrich_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.enrich_readings(
        T.snapshots(spark, base_dir), T.stations(spark, base_dir), T.sensors(spark, base_dir))


def stage_single_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_single_station(T.snapshots(spark, base_dir))


def mart_projection(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE) -> DataFrame:
    return mart.mart_projection(staged(spark, base_dir), run_date)


def reject_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return mart.null_key_rejects(staged(spark, base_dir)).select(*mart.REJECT_COLUMNS)


def new_readings(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE) -> DataFrame:
    batch = mart.mart_projection(staged(spark, base_dir), run_date)
    return mart.unseen_readings(batch.where(mart.has_key(batch)), T.mart_readings(spark, base_dir))


def dedupe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return mart.dedupe_readings(
        staged(spark, base_dir, keep_arrival=True),
        ["location_id", "sensor_id", "parameter", "value", "last_updated"])


def hourly_pollutant_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean, min and max per station and parameter of deduplicated readings."""
    return reports.hourly_means(dedupe_readings(spark, base_dir))


def peak_8h_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily peak of the running 8-hour mean per station and pollutant."""
    return exposure.peak_running_means(dedupe_readings(spark, base_dir))


def _measured(spark: SparkSession, base_dir: str, parameters) -> DataFrame:
    """Deduplicated readings of some parameters, with their units."""
    chosen = staged(spark, base_dir, keep_arrival=True).where(F.col("parameter").isin(*parameters))
    return mart.dedupe_readings(chosen, ["location_id", "parameter", "last_updated", "value", "unit"])


def limit_exceedances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days above the guideline level for daily means, per station and pollutant."""
    return exposure.limit_exceedances(_measured(spark, base_dir, exposure.DAILY_LIMITS))


def particle_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations with both particle sizes, and how often the part exceeds the whole."""
    return exposure.particle_conflicts(_measured(spark, base_dir, ["PM2.5", "PM10"]), T.stations(spark, base_dir))


def late_landing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival.landing_delays(T.snapshots(spark, base_dir))


def reading_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival.reading_versions(T.snapshots(spark, base_dir))


def revised_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.revised_readings(T.snapshots(spark, base_dir))


# ------------------------------------------------------------ reports


def latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_readings(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def latest_by_pollutant(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_by_pollutant(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def station_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.station_latest_values(
        T.snapshots(spark, base_dir), T.stations(spark, base_dir), T.sensors(spark, base_dir))


def report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_rows(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def time_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.time_series(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.box_stats(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.box_outliers(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def box_stats_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.box_stats_by_station(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def box_stats_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.box_stats_by_city(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def outliers_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.outliers_by_station(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_box_stats(T.snapshots(spark, base_dir), T.sensors(spark, base_dir))


def report_status(spark: SparkSession, base_dir: str,
                  slugs=DEFAULT_REPORT_SLUGS) -> DataFrame:
    return reports.report_status(T.snapshots(spark, base_dir), T.sensors(spark, base_dir),
                                 list(slugs))


def build_reports(spark: SparkSession, base_dir: str, prefix: str = landing.SNAPSHOT_PREFIX,
                  output_dir: str | None = None) -> DataFrame:
    """Write the three report datasets of the snapshots named with ``prefix``."""
    out = output_dir or work_area(spark, "reports")
    selected = T.snapshots(spark, base_dir).where(F.col("snapshot_name").startswith(prefix))
    return reports.write_reports(spark, selected, T.sensors(spark, base_dir), out)


# ------------------------------------------------------------ mart loads


def seeded_mart(spark: SparkSession, base_dir: str, area: str) -> str:
    """The stored mart copied into a writable, date-partitioned folder."""
    path = f"{area}/mart"
    mart.write_mart(T.mart_readings(spark, base_dir), path, "overwrite")
    return path


def load_mart(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE,
              dedupe: bool = False) -> DataFrame:
    """Incremental load of all staged readings into a copy of the stored mart."""
    area = work_area(spark, "load_mart")
    path = seeded_mart(spark, base_dir, area)
    mart.load_mart(spark, staged(spark, base_dir, keep_arrival=True), path, run_date,
                   rejects_path=f"{area}/rejects", dedupe=dedupe)
    return mart.read_mart(spark, path)


def load_mart_deduped(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE) -> DataFrame:
    return load_mart(spark, base_dir, run_date, dedupe=True)


def rebuild_mart(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE) -> DataFrame:
    """Full refresh: the mart built from all staged readings alone."""
    area = work_area(spark, "rebuild_mart")
    path = f"{area}/mart"
    mart.load_mart(spark, staged(spark, base_dir, keep_arrival=True), path, run_date,
                   rejects_path=f"{area}/rejects", full_refresh=True)
    return mart.read_mart(spark, path)


def upsert_mart(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE) -> DataFrame:
    area = work_area(spark, "upsert_mart")
    path = seeded_mart(spark, base_dir, area)
    mart.upsert_mart(spark, staged(spark, base_dir, keep_arrival=True), path, run_date,
                     rejects_path=f"{area}/rejects")
    return mart.read_mart(spark, path)


def backfill_mart_days(spark: SparkSession, base_dir: str, first=BACKFILL_DAYS[0], last=BACKFILL_DAYS[1],
                       run_date=NEXT_LOAD_DATE) -> DataFrame:
    """Replace some days of a copy of the stored mart by what the landed documents say now."""
    path = seeded_mart(spark, base_dir, work_area(spark, "backfill_mart_days"))
    mart.backfill_days(spark, staged(spark, base_dir, keep_arrival=True), path, first, last, run_date)
    return mart.read_mart(spark, path)


def load_summary(spark: SparkSession, base_dir: str, run_date=NEXT_LOAD_DATE) -> DataFrame:
    return mart.load_counts(staged(spark, base_dir), T.mart_readings(spark, base_dir), run_date)


def repair_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair a copy of the stored mart: no repeated readings, right reading dates."""
    area = work_area(spark, "repair_mart")
    path = seeded_mart(spark, base_dir, area)
    mart.repair_mart(spark, path, f"{area}/removed")
    return mart.read_mart(spark, path)


def reconcile_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.reconcile(T.snapshots(spark, base_dir), T.sensors(spark, base_dir), T.mart_readings(spark, base_dir))


def mart_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return mart.latest_stored_values(T.mart_readings(spark, base_dir))


def daily_load_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the landing zone as one load per UTC landing day, in order."""
    area = work_area(spark, "daily_load_sequence")
    path = seeded_mart(spark, base_dir, area)
    mart.replay_daily_loads(spark, T.snapshots(spark, base_dir), T.stations(spark, base_dir),
                            T.sensors(spark, base_dir), path, f"{area}/by_day",
                            rejects_path=f"{area}/rejects")
    return mart.read_mart(spark, path)


def daily_load_sequence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows staged, rejected, skipped and appended by each load of the daily replay."""
    return mart.daily_load_counts(T.snapshots(spark, base_dir), T.mart_readings(spark, base_dir),
                                  daily_load_sequence(spark, base_dir))


# ------------------------------------------------------------ checks


def check_unique_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_values(staged(spark, base_dir), ["location_id"])


def check_unique_mart_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_values(T.mart_readings(spark, base_dir), list(mart.KEY))


def check_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dimension_key_problems(T.stations(spark, base_dir), T.sensors(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_counts(staged(spark, base_dir))


def check_accepted_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rejected_values(staged(spark, base_dir), "country", quality.ACCEPTED_COUNTRIES)


def check_accepted_parameter(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rejected_values(staged(spark, base_dir), "parameter",
                                   quality.ACCEPTED_PARAMETERS)


def check_parameter_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    bad = quality.rejected_values(staged(spark, base_dir), "parameter",
                                  quality.ACCEPTED_PARAMETERS, quality.normalized_parameter)
    return bad.select("parameter", quality.normalized_parameter(F.col("parameter")).alias("normalized"),
                      "n_rows")


def check_value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir)
    return s.where(quality.out_of_range(s)).select(
        "location_id", "sensor_id", "parameter", "value", "last_updated")


def check_parameter_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.range_check_on_text(staged(spark, base_dir), "parameter")


def run_declared_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.declared_suite(staged(spark, base_dir))


def run_corrected_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    deduped = mart.dedupe_readings(staged(spark, base_dir, keep_arrival=True),
                                   staging.STAGED_COLUMNS)
    return quality.corrected_suite(deduped)


# ------------------------------------------------------------ dimensions


def unknown_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.unknown_sensors(flatten_readings(spark, base_dir), T.sensors(spark, base_dir))


def unknown_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.unknown_stations(flatten_readings(spark, base_dir),
                                       T.stations(spark, base_dir))


def silent_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.silent_sensors(flatten_readings(spark, base_dir), T.sensors(spark, base_dir))


def stale_stations(spark: SparkSession, base_dir: str, run_date=OUTAGE_DATE, hours: int = 3) -> DataFrame:
    return outages.stale_stations(flatten_readings(spark, base_dir), T.stations(spark, base_dir), run_date, hours)


def sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return outages.sensor_outages(flatten_readings(spark, base_dir), T.sensors(spark, base_dir))


def complete_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete a copy of the station dimension from readings and city searches."""
    area = work_area(spark, "complete_stations")
    path = f"{area}/stations"
    versions.replace_table(T.stations(spark, base_dir), path)
    dimensions.complete_stations(spark, path, T.snapshots(spark, base_dir), T.city_lookups(spark, base_dir),
                                 f"{area}/unnamed")
    return versions.read_version(spark, path, dimensions.STATION_SCHEMA)


# ------------------------------------------------------------ landing


def decode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.decode_responses(T.responses(spark, base_dir))


def fetch_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.fetch_latest(T.responses(spark, base_dir))


def resolve_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.resolve_locations(T.city_lookups(spark, base_dir))


def snapshot_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.snapshot_names(T.responses(spark, base_dir))


def parse_snapshot_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.parse_snapshot_names(T.snapshots(spark, base_dir))


def encode_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.encode_snapshots(T.snapshots(spark, base_dir))


def nonempty_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.nonempty_snapshots(T.snapshots(spark, base_dir))


def scan_city_snapshots(spark: SparkSession, base_dir: str,
                        slug: str = DEFAULT_CITY_SLUG) -> DataFrame:
    city = landing.city_snapshots(T.snapshots(spark, base_dir), slug)
    return staging.flatten_readings(city).select(
        "snapshot_name", "location_id", "sensor_id", "value", "latitude", "longitude",
        "last_updated")


def dedupe_landed_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landed_copies_removed(T.snapshots(spark, base_dir))


def dedupe_repolled_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.first_of_repolls(T.snapshots(spark, base_dir))


def compact_landing_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the landed documents into a fetch-date-partitioned table."""
    path = f"{work_area(spark, 'compact_landing_zone')}/raw"
    landing.compact(T.snapshots(spark, base_dir), path)
    return spark.read.parquet(path).select("snapshot_name", "landed_at", "fetch_date")


def ingest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the replayed replies; returns one outcome row per reply."""
    area = work_area(spark, "ingest_snapshots")
    outcomes = landing.ingest(spark, T.city_lookups(spark, base_dir),
                              T.responses(spark, base_dir), f"{area}/landing",
                              f"{area}/ingest_errors", f"{area}/locations")
    return outcomes
