"""Live ingest of many cities: search a city's station, fetch its latest
readings, land the document, and report what became of every poll.

Both requests are Spark jobs over a table of polls. Each task works through its
requests one at a time, so ``concurrency`` bounds the requests that run at
once. A request is repeated until a reply is usable, with a pause that doubles,
up to ``max_attempts`` times. Replies are stored before anything else reads
them, so no request is sent twice. What a reply means is decided by the
same column expressions that decode recorded replies. A failing city leaves the
others alone.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import latest_request_path, snapshot_file_name
from aerolake.sources import landing

SEARCH_PATH = "/v3/locations"
REPLY_SCHEMA = "poll_id long, attempts int, http_status int, body string"
MAX_ATTEMPTS = 4

# Takes a row with ``path``, ``city`` (set for searches), the columns of the poll, and the number of the attempt
# from 1. Returns (http status, body text); raises TimeoutError or OSError if no reply arrives.
Transport = Callable[[dict, int], "tuple[int, str]"]


def http_transport(base_url: str, api_key: str, timeout_seconds: float = 10.0) -> Transport:
    """GET requests with the key in a header. A search carries the city's name and a limit of 1."""
    def call(row: dict, attempt: int) -> tuple[int, str]:
        query = f"?{urllib.parse.urlencode({'name': row['city'], 'limit': 1})}" if row["path"] == SEARCH_PATH else ""
        request = urllib.request.Request(f"{base_url.rstrip('/')}{row['path']}{query}",
                                         headers={"X-API-Key": api_key, "Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
    return call


def _is_usable(status: int | None, body: str | None) -> bool:
    """A reply with status 200 whose body is a JSON object."""
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body, parse_constant=json.JSONDecoder().decode), dict)
    except ValueError:
        return False


def send(requests: DataFrame, transport: Transport, max_attempts: int = MAX_ATTEMPTS, backoff_seconds: float = 1.0,
         concurrency: int | None = None) -> DataFrame:
    """The last reply to each request (``poll_id``, ``path`` and what ``transport`` reads), and the attempts made.

    Status and body are NULL if the last attempt had no reply. No message of the transport is kept, since it might hold the key."""
    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                for attempt in range(1, max_attempts + 1):
                    if attempt > 1 and backoff_seconds:
                        time.sleep(backoff_seconds * 2 ** (attempt - 2))
                    try:
                        status, body = transport(row, attempt)
                    except (OSError, http.client.HTTPException):  # a timeout is an OSError
                        status, body = None, None
                    if _is_usable(status, body):
                        break
                rows.append((row["poll_id"], attempt, status, body))
            yield pd.DataFrame(rows, columns=["poll_id", "attempts", "http_status", "body"]).astype(
                {"attempts": "int32", "http_status": "Int32"})

    # The task code travels with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    requests = requests.repartition(concurrency) if concurrency else requests
    return requests.mapInPandas(run, REPLY_SCHEMA)


def ingest_cities(polls: DataFrame, transport: Transport, folder: str, landing_path: str,
                  max_attempts: int = MAX_ATTEMPTS, backoff_seconds: float = 1.0,
                  concurrency: int | None = None) -> DataFrame:
    """Poll the cities of ``polls`` (``poll_id``, ``city``, ``polled_at``) and land their latest readings.

    Stores the replies and the outcomes in ``folder``, which must be new, and adds documents with readings to the landing
    zone. Returns one row per poll: ``poll_id``, ``city``, ``location_id`` (the station found), ``outcome``,
    ``search_attempts``, ``fetch_attempts``, ``n_readings`` and ``snapshot_name`` (both NULL unless landed). ``outcome`` is ``search_failed``
    or ``fetch_failed`` (no usable reply), ``no_station`` (none found), ``empty`` (no readings) or ``landed``.
    Polls that did not land are the error rows.
    """
    spark, folder = polls.sparkSession, folder.rstrip("/")

    def replies(requests: DataFrame, name: str) -> DataFrame:
        send(requests, transport, max_attempts, backoff_seconds, concurrency).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = (F.col("http_status") == 200) & landing.is_json_object(F.col("body"))
    searches = replies(polls.withColumn("path", F.lit(SEARCH_PATH)), "searches")
    stations = landing.resolve_locations(searches.withColumns({"lookup_id": F.col("poll_id"), "city": F.lit("")})).select(
        F.col("lookup_id").alias("poll_id"), "location_id")
    found = polls.join(stations, "poll_id").withColumn("path", latest_request_path("location_id"))
    readings = replies(found, "readings")

    searched = searches.select("poll_id", F.col("attempts").alias("search_attempts"),
                               F.coalesce(usable, F.lit(False)).alias("answered"))
    fetched = readings.select("poll_id", F.col("attempts").alias("fetch_attempts"), "body",
                              F.coalesce(usable, F.lit(False)).alias("fetched"),
                              F.size(landing.decode_document(F.col("body"))["results"]).cast("long").alias("n"))
    outcome = (F.when(~F.col("answered"), "search_failed").when(F.col("location_id").isNull(), "no_station")
               .when(~F.col("fetched"), "fetch_failed").when(F.coalesce("n", F.lit(0)) <= 0, "empty").otherwise("landed"))
    landed = F.col("outcome") == "landed"
    (polls.select("poll_id", "city", "polled_at").join(searched, "poll_id").join(stations, "poll_id", "left")
     .join(fetched, "poll_id", "left").withColumn("outcome", outcome)
     .select("poll_id", "city", "polled_at", "location_id", "outcome", "search_attempts",
             F.coalesce("fetch_attempts", F.lit(0)).alias("fetch_attempts"), F.when(landed, F.col("n")).alias("n_readings"),
             F.when(landed, snapshot_file_name("city", "polled_at")).alias("snapshot_name"), "body")
     .write.parquet(f"{folder}/outcomes"))
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    landing.land_documents(outcomes.where(landed).select(
        "snapshot_name", F.col("polled_at").alias("landed_at"), "body", F.to_date("polled_at").alias("fetch_date")), landing_path)
    return outcomes.drop("polled_at", "body")
