"""Retries, timeouts and error rows of the fetch job, with a made-up
transport standing in for the API (no network)."""

import datetime as dt
import http.client
import json
import sys

from pyspark import cloudpickle

from aerolake.sources import fetch

# The transport below runs in executor processes that cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AT = dt.datetime(2026, 3, 4, 5, 0)
# Made-up reply body for the test.
OK_BODY = json.dumps({"meta": {"found": 1}, "results": [
    {"datetime": {"utc": "2026-03-04T05:00:00Z", "local": "x"}, "value": 1.0,
     "coordinates": None, "sensorsId": 7, "locationsId": 1}]})


def transport(row, attempt):
    station = row["location_id"]
    if station == 1:                       # fails once, then answers
        return (503, "busy") if attempt == 1 else (200, OK_BODY)
    if station == 2:                       # always rate limited
        return 429, '{"detail": "slow down"}'
    if station == 3:                       # never answers
        raise TimeoutError("made-up timeout")
    if station == 4:                       # not found: not retried
        return 404, '{"detail": "not found"}'
    if station == 6:                       # breaks off
        raise http.client.IncompleteRead(b"")
    if station == 7:
        raise ConnectionRefusedError("made-up refusal")
    return 200, OK_BODY[:20]               # truncated body


def test_fetch_retries_and_turns_failures_into_rows(spark):
    requests = spark.createDataFrame([(i, "C", i, AT) for i in range(1, 8)],
                                     "request_id long, city string, location_id long, "
                                     "requested_at timestamp")
    out = fetch.fetch_with_retries(requests, transport, max_attempts=3, backoff_seconds=0.0,
                                   concurrency=2)
    got = {r.request_id: (r.attempts, r.ok, r.error) for r in fetch.classify(out).collect()}
    assert got == {1: (2, True, None), 2: (3, False, "status 429"), 3: (3, False, "timeout"),
                   4: (1, False, "status 404"), 5: (1, False, "malformed"), 6: (3, False, "connection error: IncompleteRead"),
                   7: (3, False, "connection error: ConnectionRefusedError")}
