"""Fetching latest readings for many stations, in parallel, with timeouts
and bounded retries.

The input is a table of requests (one row per station to poll). Spark
distributes it; each task works through its rows one request at a time, so
the number of partitions bounds how many requests run at once against the
API. A request that times out or gets 429 or 5xx is retried after an
exponential backoff, up to ``max_attempts``; every request ends as exactly
one outcome row, a failure included, so one failing station never stops the
others. The API key is given to the transport only; it never enters a column
or an error message.

The outcomes should be written once and read back before anything else uses
them: recomputing the DataFrame would call the API again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import socket
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources import landing

# Statuses worth another attempt: rate limiting and server-side failures.
RETRYABLE_STATUS = frozenset({429, 500, 502, 503, 504})

OUTCOME_SCHEMA = ("request_id long, city string, location_id long, requested_at timestamp, "
                  "attempts int, http_status int, body string, transport_error string")

# A transport takes the request row and the attempt number (from 1) and
# returns (http status, body text); it raises TimeoutError or OSError when
# no reply arrives.
Transport = Callable[[dict, int], "tuple[int, str]"]


def http_transport(base_url: str, api_key: str, timeout_seconds: float = 10.0) -> Transport:
    """GET ``<base_url>/v3/locations/<location_id>/latest`` with the key header."""
    def call(row: dict, attempt: int) -> tuple[int, str]:
        url = f"{base_url.rstrip('/')}/v3/locations/{int(row['location_id'])}/latest"
        req = urllib.request.Request(url, headers={"X-API-Key": api_key,
                                                   "Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return call


def _attempt_all(row: dict, transport: Transport, max_attempts: int,
                 backoff_seconds: float) -> tuple[int, int | None, str | None, str | None]:
    status, body, error = None, None, None
    attempt = 0
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(row, attempt)
            error = None
        except (TimeoutError, socket.timeout):
            status, body, error = None, None, "timeout"
        except (OSError, http.client.HTTPException) as exc:  # the latter: a reply that breaks off
            status, body, error = None, None, f"connection error: {type(exc).__name__}"
        if status is not None and status not in RETRYABLE_STATUS:
            break
        if attempt < max_attempts and backoff_seconds > 0:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
    return attempt, status, body, error


def fetch_with_retries(requests: DataFrame, transport: Transport, max_attempts: int = 3,
                       backoff_seconds: float = 1.0, concurrency: int | None = None) -> DataFrame:
    """One outcome row per request row (request_id, city, location_id, and
    requested_at when present), with attempts, status, body and the
    transport error of the last attempt."""
    def run(batches):
        for pdf in batches:
            rows = []
            for row in pdf.to_dict("records"):
                attempts, status, body, error = _attempt_all(row, transport, max_attempts,
                                                             backoff_seconds)
                asked = row.get("requested_at")
                if asked is None or pd.isna(asked):
                    asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                rows.append((row["request_id"], row["city"], row["location_id"], asked,
                             attempts, status, body, error))
            yield pd.DataFrame(rows, columns=["request_id", "city", "location_id",
                                              "requested_at", "attempts", "http_status",
                                              "body", "transport_error"]).astype(
                {"attempts": "int32", "http_status": "Int32"})
    # The task code travels with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spread = requests.repartition(concurrency) if concurrency else requests
    return spread.mapInPandas(run, OUTCOME_SCHEMA)


def classify(outcomes: DataFrame) -> DataFrame:
    """Fetch outcomes with ``ok``, ``n_readings`` and ``error`` as the ingest
    job defines them, plus the number of attempts."""
    classified = landing.ingest_outcomes(outcomes)
    return classified.join(outcomes.select("request_id", "attempts", "transport_error"), "request_id").select(
        "request_id", "city", "location_id", "fetched_at", "attempts", "ok", "n_readings",
        F.coalesce("transport_error", "error").alias("error"))
