"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API sends instants as ISO 8601 text in UTC with a literal Z suffix.
UTC_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_utc_instant(text: Column | str) -> Column:
    """ISO 8601 UTC text -> TIMESTAMP; text that does not parse gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(UTC_INSTANT_FORMAT))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def city_slug(city: Column | str) -> Column:
    """City name lower-cased with each space turned into '_' (nothing else changes)."""
    col = F.col(city) if isinstance(city, str) else city
    return F.replace(F.lower(col), F.lit(" "), F.lit("_"))


def fetch_stamp(ts: Column | str) -> Column:
    """Fetch time formatted to the second, as used in landing file names."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyyMMdd_HHmmss")


def snapshot_file_name(city: Column | str, fetched_at: Column | str) -> Column:
    """Landing file name ``aq_snapshot_<city slug>_<yyyyMMdd_HHmmss>.json``."""
    return F.concat(F.lit("aq_snapshot_"), city_slug(city), F.lit("_"),
                    fetch_stamp(fetched_at), F.lit(".json"))


def latest_request_path(location_id: Column | str) -> Column:
    """Request path of the latest-readings call for one station."""
    col = F.col(location_id) if isinstance(location_id, str) else location_id
    return F.concat(F.lit("/v3/locations/"), col.cast("string"), F.lit("/latest"))
