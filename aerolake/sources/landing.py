"""The landing zone: decoding API replies, naming and encoding snapshot
documents, scanning landed JSON, and compacting it into the raw table.

A snapshot document is one reply of the latest-readings request:
``{"meta": {...}, "results": [...]}``. In the landing zone each document is
one JSON line carrying ``snapshot_name`` (city and fetch time exist only
there), ``landed_at``, ``meta`` and ``results``, partitioned by fetch date.
A folder of multi-line documents would be one task per file. The files are
compressed, since names of fields make up most of the text, and hold a bounded
number of documents, since a compressed file is read by one task.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from aerolake.functions.columns import (city_slug, latest_request_path, parse_utc_instant,
                                        snapshot_file_name)
from aerolake.sources import versions

META_TYPE = StructType([
    StructField("name", StringType()),
    StructField("website", StringType()),
    StructField("page", LongType()),
    StructField("limit", LongType()),
    StructField("found", LongType()),
])
READING_TYPE = StructType([
    StructField("datetime", StructType([StructField("utc", StringType()),
                                        StructField("local", StringType())])),
    StructField("value", DoubleType()),
    StructField("coordinates", StructType([StructField("latitude", DoubleType()),
                                           StructField("longitude", DoubleType())])),
    StructField("sensorsId", LongType()),
    StructField("locationsId", LongType()),
])
DOCUMENT_TYPE = StructType([
    StructField("meta", META_TYPE),
    StructField("results", ArrayType(READING_TYPE)),
])
# One landed document: the snapshot table's row.
SNAPSHOT_SCHEMA = StructType([
    StructField("snapshot_name", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("meta", META_TYPE),
    StructField("results", ArrayType(READING_TYPE)),
])
# Location-search reply: only the station ids of each match are read.
LOOKUP_TYPE = StructType([
    StructField("results", ArrayType(StructType([
        StructField("locationsId", LongType()),
        StructField("id", LongType()),
        StructField("name", StringType()),
    ]))),
])

# Documents in one file of the landing zone.
MAX_FILE_DOCUMENTS = 100_000
# Files of different dates that one task keeps open.
MAX_OPEN_FILES = 200
SNAPSHOT_PREFIX = "aq_snapshot_"
# Text form of landed_at in landing lines (UTC, microseconds).
LANDED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# <prefix><slug>_<yyyyMMdd>_<HHmmss>.json; the slug may itself hold '_'.
SNAPSHOT_NAME_PATTERN = r"^aq_snapshot_(.+)_([0-9]{8})_([0-9]{6})\.json$"


def is_json_object(body: Column) -> Column:
    """True when the text is one complete JSON object (false for NULL)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def decode_document(body: Column) -> Column:
    """Body text -> struct<meta, results>; fields of the wrong type become NULL."""
    return F.from_json(body, DOCUMENT_TYPE)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Every reply with its decoded document, never failing on bad text.

    Columns: request_id, parsed, n_results, found, corrupt. A body that is
    not a JSON object stays visible in ``corrupt``; a NULL body is simply
    not parsed.
    """
    parsed = is_json_object(F.col("body"))
    doc = F.when(parsed, decode_document(F.col("body")))
    return responses.select(
        "request_id",
        parsed.alias("parsed"),
        F.size(doc["results"]).cast("long").alias("_n"),
        doc["meta"]["found"].alias("found"),
        F.when(~parsed & F.col("body").isNotNull(), F.col("body")).alias("corrupt"),
    ).select("request_id", "parsed",
             F.when(F.col("_n") >= 0, F.col("_n")).alias("n_results"), "found", "corrupt")


def successful_documents(responses: DataFrame) -> DataFrame:
    """Replies with status 200 and a JSON-object body, decoded."""
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    return responses.where(ok).withColumn("doc", decode_document(F.col("body")))


def flatten_document_readings(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per results element of the decoded ``doc`` column."""
    return docs.select(*keep, F.explode("doc.results").alias("r")).select(
        *keep,
        F.col("r.locationsId").alias("location_id"),
        F.col("r.sensorsId").alias("sensor_id"),
        F.col("r.value").alias("value"),
        F.col("r.coordinates.latitude").alias("latitude"),
        F.col("r.coordinates.longitude").alias("longitude"),
        parse_utc_instant(F.col("r.datetime.utc")).alias("last_updated"),
    )


def fetch_latest(responses: DataFrame) -> DataFrame:
    """Flat readings of every successful latest-readings reply."""
    return flatten_document_readings(successful_documents(responses), ["request_id"])


def ingest_outcomes(responses: DataFrame) -> DataFrame:
    """One row per reply: the document to land, or why there is none.

    ``ok`` when status is 200 and the body is a JSON object with a non-empty
    ``results`` array. ``error`` is 'status <code>', 'timeout' (no status),
    'malformed' (unparseable body) or 'empty' (missing, NULL or empty
    results). Also carries ``body``, the reply text, for verbatim landing.
    """
    status = F.col("http_status")
    parsed = is_json_object(F.col("body"))
    doc = F.when(parsed, decode_document(F.col("body")))
    n = F.size(doc["results"])
    error = (F.when(status.isNull(), F.lit("timeout"))
             .when(status != 200, F.concat(F.lit("status "), status.cast("string")))
             .when(~parsed, F.lit("malformed"))
             .when(F.coalesce(n, F.lit(-1)) <= 0, F.lit("empty")))
    return responses.select(
        "request_id",
        snapshot_file_name(F.col("city"), F.col("requested_at")).alias("snapshot_name"),
        "city", "location_id",
        F.col("requested_at").alias("fetched_at"),
        error.isNull().alias("ok"),
        F.when(error.isNull(), n.cast("long")).alias("n_readings"),
        error.alias("error"),
        "body",
    )


def landed_documents(outcomes: DataFrame) -> DataFrame:
    """The ok outcomes as landing rows: snapshot_name, landed_at, body, fetch_date."""
    return outcomes.where("ok").select(
        "snapshot_name",
        F.col("fetched_at").alias("landed_at"),
        "body",
        F.to_date("fetched_at").alias("fetch_date"),
    )


def _json_string(text: Column) -> Column:
    """A string column as a quoted, escaped JSON string literal."""
    wrapped = F.to_json(F.struct(text.alias("v")))          # {"v":"..."}
    return wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))


def _header(snapshot_name: Column, landed_at: Column) -> Column:
    """Opening of a landing line: ``{"snapshot_name":..,"landed_at":..``."""
    return F.concat(
        F.lit('{"snapshot_name":'), _json_string(snapshot_name),
        F.lit(',"landed_at":"'), F.date_format(landed_at, LANDED_AT_FORMAT), F.lit('"'))


def _with_members(header: Column, obj: Column) -> Column:
    """The landing columns followed by the members of the JSON object text
    ``obj`` (which may have none)."""
    rest = obj.substr(F.lit(2), F.length(obj))
    return F.concat(header, F.when(F.ltrim(rest).startswith("}"), rest)
                    .otherwise(F.concat(F.lit(","), rest)))


def document_line(snapshot_name: Column, landed_at: Column, body: Column) -> Column:
    """One JSON line: the reply's members verbatim, after the landing columns.

    Raw line breaks can only stand between JSON tokens (inside strings they
    are escaped), so turning them into spaces keeps the document's content,
    extra members included, on one line.
    """
    flat = F.trim(F.regexp_replace(body, "[\\r\\n]+", " "))
    return _with_members(_header(snapshot_name, landed_at), flat)


@contextmanager
def files_kept_open(spark: SparkSession):
    """Write by date with a file open for each date of a task, instead of sorting its rows first.

    For text only: an open Parquet file holds its rows in memory. Dates beyond ``MAX_OPEN_FILES`` are sorted."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _append_lines(lines: DataFrame, landing_path: str) -> None:
    # The text is many times larger than the stored tables, so sorting it would spill.
    with files_kept_open(lines.sparkSession):
        (lines.write.mode("append").partitionBy("fetch_date").option("compression", "gzip")
         .option("maxRecordsPerFile", MAX_FILE_DOCUMENTS).text(landing_path))


def _not_landed(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """``lines`` without as many copies of each as ``landed`` holds.

    Landed lines are compared by their digests, so that their text stays where it is."""
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    held = landed.select(digest).groupBy("digest").agg(F.count(F.lit(1)).alias("held"))
    copy = F.row_number().over(Window.partitionBy("digest").orderBy("fetch_date"))
    return (lines.select("*", digest).withColumn("copy", copy).join(held, "digest", "left")
            .where(F.col("copy") > F.coalesce("held", F.lit(0))).select(*lines.columns))


def land_documents(docs: DataFrame, landing_path: str) -> None:
    """Add reply documents to the landing zone as JSON lines by fetch date.

    Lines that lie there already are not added again, so a run can be repeated. Only
    the dates of ``docs`` are compared.
    """
    spark = docs.sparkSession
    lines = docs.select(document_line(F.col("snapshot_name"), F.col("landed_at"), F.col("body")).alias("value"), "fetch_date")
    if versions.path_exists(spark, landing_path):
        dates = [r.fetch_date for r in docs.select("fetch_date").distinct().collect()]  # one per day
        landed = spark.read.schema("value string, fetch_date date").text(landing_path)
        lines = _not_landed(lines, landed.where(F.col("fetch_date").isin(dates)))
    _append_lines(lines, landing_path)


def land_snapshots(snapshots: DataFrame, landing_path: str) -> None:
    """Append stored snapshot rows to a landing zone as JSON lines by fetch date.

    The inverse of scanning: each row is encoded with ``encode_snapshots``'s
    encoding, so a scan with the fixed schema gives the rows back.
    """
    line = _with_members(_header(F.col("snapshot_name"), F.col("landed_at")),
                         F.to_json(F.struct("meta", "results")))
    _append_lines(with_fetch_date(snapshots).select(line.alias("value"), "fetch_date"), landing_path)


def resolve_locations(lookups: DataFrame) -> DataFrame:
    """City searches that resolve to a station id.

    Status 200, a JSON-object body, a non-empty ``results`` array, and a
    first element whose ``locationsId`` (or else ``id``) is neither NULL
    nor 0. The city is kept exactly as searched.
    """
    first = F.get(F.from_json(F.col("body"), LOOKUP_TYPE)["results"], 0)
    loc = F.coalesce(first["locationsId"], first["id"])
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    return (lookups.where(ok)
            .select("lookup_id", "city", loc.alias("location_id"))
            .where(F.col("location_id").isNotNull() & (F.col("location_id") != 0)))


def found_stations(lookups: DataFrame) -> DataFrame:
    """Name and city of every station that a city search returned, at any place of its reply.

    Of several searches the latest counts, and within it the first match. The city
    is the one searched, without spaces at either end.
    """
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    matches = lookups.where(ok).select(
        "lookup_id", "requested_at", F.trim("city").alias("city"),
        F.posexplode(F.from_json("body", LOOKUP_TYPE)["results"]).alias("place", "match"))
    order = F.struct("requested_at", "lookup_id", -F.col("place"))
    return (matches.select(F.coalesce("match.locationsId", "match.id").alias("location_id"),
                           F.struct(F.col("match.name").alias("location_name"), "city").alias("found"), order.alias("order"))
            .where(F.col("location_id").isNotNull() & F.col("found.location_name").isNotNull())
            .groupBy("location_id").agg(F.max_by("found", "order").alias("found"))
            .select("location_id", "found.location_name", "found.city"))


def snapshot_names(responses: DataFrame) -> DataFrame:
    """Landing file name and request path of every reply with a city and time."""
    return (responses.where(F.col("city").isNotNull() & F.col("requested_at").isNotNull())
            .select("request_id", city_slug("city").alias("slug"),
                    snapshot_file_name(F.col("city"), F.col("requested_at")).alias("snapshot_name"),
                    latest_request_path("location_id").alias("request_path")))


def name_slug(name: Column) -> Column:
    """City slug recorded in a snapshot file name; NULL if the name is not one."""
    s = F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 1)
    return F.when(name.rlike(SNAPSHOT_NAME_PATTERN), s)


def name_fetched_at(name: Column) -> Column:
    """Fetch time recorded in a snapshot file name (UTC); NULL if absent."""
    digits = F.concat(F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 2),
                      F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 3))
    return F.when(name.rlike(SNAPSHOT_NAME_PATTERN),
                  F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")))


def parse_snapshot_names(snapshots: DataFrame) -> DataFrame:
    """Slug and fetch time of every distinct snapshot name."""
    names = snapshots.select("snapshot_name").distinct()
    return names.select("snapshot_name", name_slug(F.col("snapshot_name")).alias("slug"),
                        name_fetched_at(F.col("snapshot_name")).alias("fetched_at"))


def fetch_date(snapshots: DataFrame) -> Column:
    """UTC fetch date from the file name, else the landing date."""
    return F.coalesce(F.to_date(name_fetched_at(F.col("snapshot_name"))), F.to_date("landed_at"))


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each snapshot as one line of JSON text with members meta and results."""
    return snapshots.select("snapshot_name",
                            F.to_json(F.struct("meta", "results")).alias("body"))


def nonempty_snapshots(snapshots: DataFrame) -> DataFrame:
    """Documents with at least one reading."""
    return (snapshots.where(F.size("results") > 0)
            .select("snapshot_name", "landed_at", F.size("results").alias("n_results")))


def city_prefix(slug: str) -> str:
    return f"{SNAPSHOT_PREFIX}{slug}_"


def city_snapshots(snapshots: DataFrame, slug: str) -> DataFrame:
    """Documents of one city, chosen by the exact, case-sensitive name prefix."""
    return snapshots.where(F.col("snapshot_name").startswith(city_prefix(slug)))


def landed_copies_removed(snapshots: DataFrame) -> DataFrame:
    """One row per distinct whole document (all four columns equal)."""
    return (snapshots.dropDuplicates()
            .select("snapshot_name", "landed_at",
                    F.when(F.col("results").isNotNull(), F.size("results")).alias("n_results")))


def first_of_repolls(snapshots: DataFrame) -> DataFrame:
    """One document per group of equal ``results`` arrays, the earliest.

    Equality is element by element and field by field, NULL equal to NULL;
    names, times and meta may differ. The array is the grouping key, so each
    group is combined map-side and only one candidate per task crosses the
    shuffle. ``repolls`` counts the rows of the group.
    """
    docs = snapshots.where(F.size("results") > 0)
    return (docs.groupBy("results")
            .agg(F.min_by(F.struct("snapshot_name", "landed_at"),
                          F.struct("landed_at", "snapshot_name")).alias("_first"),
                 F.count(F.lit(1)).alias("repolls"),
                 F.first(F.size("results")).alias("n_results"))
            .select("_first.snapshot_name", "_first.landed_at", "n_results", "repolls"))


def with_fetch_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("fetch_date", fetch_date(snapshots))


def compact(snapshots: DataFrame, table_path: str) -> None:
    """Rewrite landed documents as a Parquet table partitioned by fetch date.

    An overwrite, so a rerun over the same landing zone gives the same table.
    Rows are rebalanced by fetch date, so each date gets few, well-sized
    files and a busy date is split over several tasks.
    """
    (with_fetch_date(snapshots).hint("rebalance", "fetch_date")
     .write.mode("overwrite").partitionBy("fetch_date").parquet(table_path))


def scan_landing_zone(spark: SparkSession, landing_path: str, infer: bool = False) -> DataFrame:
    """Every landed JSON document under ``landing_path`` (files in all subfolders).

    With the fixed schema a document that does not match stops the scan
    (``FAILFAST``) instead of silently losing readings. ``infer`` reads the
    schema from the data, so new fields of the API reach the raw table.
    """
    reader = (spark.read.option("mode", "FAILFAST").option("recursiveFileLookup", "true")
              .option("timestampFormat", LANDED_AT_FORMAT))
    if not infer:
        reader = reader.schema(SNAPSHOT_SCHEMA)
    return reader.json(landing_path)


def build_raw_table(spark: SparkSession, landing_path: str, table_path: str,
                    view_name: str | None = "raw_snapshots") -> DataFrame:
    """Full refresh of the raw table from every landed document.

    Each run replaces the whole table in one step; the returned DataFrame reads
    the new rows. With ``view_name``, that view shows them as well, and so do views over it.
    """
    docs = scan_landing_zone(spark, landing_path).select(*SNAPSHOT_SCHEMA.fieldNames())
    versions.replace_table(docs, table_path)
    if view_name:
        versions.create_view(spark, table_path, view_name)
    return versions.read_version(spark, table_path, SNAPSHOT_SCHEMA)


def ingest(spark: SparkSession, lookups: DataFrame, responses: DataFrame, landing_path: str,
           errors_path: str, locations_path: str) -> DataFrame:
    """Ingest job over replayed replies.

    First resolves the searched cities to station ids (written beside the
    landing zone), then decodes every latest-readings reply once into an
    outcome table, appends the ok documents to the landing zone as JSON
    lines by fetch date, and writes the failed ones as error rows beside it.
    One failing station never affects the others. Returns the outcomes.
    """
    resolve_locations(lookups).write.mode("overwrite").parquet(locations_path)
    outcomes_path = f"{errors_path.rstrip('/')}_outcomes"
    ingest_outcomes(responses).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    land_documents(landed_documents(outcomes), landing_path)
    (outcomes.where(~F.col("ok"))
     .select("request_id", "city", "location_id", "fetched_at", "error")
     .write.mode("overwrite").parquet(errors_path))
    return outcomes.drop("body")
