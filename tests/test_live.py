"""Live ingest against replies made up for the test."""

import contextlib
import datetime as dt
import json
import sys
from types import SimpleNamespace

from pyspark import cloudpickle
from pyspark.sql import functions as F

from aerolake.sources import landing, live

cloudpickle.register_pickle_by_value(sys.modules[__name__])
AT = dt.datetime(2026, 3, 1, 5, 30, 7)
FOUND = '{"results": [{"id": 7, "name": "x"}]}'
READINGS = json.dumps({"meta": {"found": 2, "license": "é"}, "results": [{"value": 1.5}, {"value": None}]}, indent=4)
BROKEN, EMPTY = '{"results": [', '{"results": []}'

# Replies to the search and to the fetch, one per attempt, and what must come of them.
CASES = {
    "lands at once": ([(200, FOUND)], [(200, READINGS)], ("landed", 7, 1, 1, 2)),
    "lands at the last attempt": ([(500, "x"), (429, "{}"), (200, BROKEN), (200, FOUND)],
                                  [None, (401, "{}"), (200, "[1]"), (200, READINGS), (200, EMPTY)], ("landed", 7, 4, 4, 2)),
    "search fails": ([None, (500, FOUND), (200, BROKEN), (200, "null"), (200, FOUND)], [(200, READINGS)],
                     ("search_failed", None, 4, 0, None)),
    "search without reply": ([], [], ("search_failed", None, 4, 0, None)),
    "no result": ([(200, EMPTY), (200, FOUND)], [(200, READINGS)], ("no_station", None, 1, 0, None)),
    "station 0": ([(200, '{"results": [{"locationsId": 0, "id": 7}]}')], [], ("no_station", None, 1, 0, None)),
    "fetch fails": ([(200, FOUND)], [(200, None)], ("fetch_failed", 7, 1, 4, None)),
    "no readings": ([(200, FOUND)], [(404, "{}"), (200, EMPTY)], ("empty", 7, 1, 2, None)),
    "readings of a wrong type": ([(200, FOUND)], [(200, '{"results": 3}')], ("empty", 7, 1, 1, None)),
}


def answer(row, attempt):
    search, fetch = CASES[row["city"]][:2]
    replies = search if row["path"] == "/v3/locations" else fetch if row["path"] == "/v3/locations/7/latest" else []
    if attempt > len(replies) or replies[attempt - 1] is None:
        raise TimeoutError("key=secret")
    return replies[attempt - 1]


def test_each_city_has_its_own_outcome_and_lands_once(spark, tmp_path):
    polls = spark.createDataFrame([(i, city, AT) for i, city in enumerate(CASES)], "poll_id long, city string, polled_at timestamp")
    zone = str(tmp_path / "landing")
    for run in ("first", "again"):   # a repeated run lands nothing twice
        rows = live.ingest_cities(polls, answer, str(tmp_path / run), zone, backoff_seconds=0, concurrency=3).collect()
    assert {r.city: (r.outcome, r.location_id, r.search_attempts, r.fetch_attempts, r.n_readings) for r in rows} == {
        city: case[2] for city, case in CASES.items()}
    names = {r.snapshot_name for r in rows} - {None}
    assert names == {"aq_snapshot_lands_at_once_20260301_053007.json", "aq_snapshot_lands_at_the_last_attempt_20260301_053007.json"}
    landed = landing.scan_landing_zone(spark, zone, infer=True).select("snapshot_name", "meta.license", F.size("results")).collect()
    assert sorted(map(tuple, landed)) == sorted((n, "é", 2) for n in names)
    assert "secret" not in str(rows)


def test_requests_carry_the_key_in_a_header_and_the_city_in_a_search(monkeypatch):
    sent, reply = [], contextlib.nullcontext(SimpleNamespace(status=200, read=lambda: b"{}"))
    monkeypatch.setattr(live.urllib.request, "urlopen", lambda request, timeout: sent.append((request, timeout)) or reply)
    call = live.http_transport("https://api.example/", "k", 3)
    for path in ("/v3/locations", "/v3/locations/7/latest"):
        assert call({"path": path, "city": "São Tomé"}, 1) == (200, "{}")
    assert [r.full_url for r, _ in sent] == ["https://api.example/v3/locations?name=S%C3%A3o+Tom%C3%A9&limit=1",
                                             "https://api.example/v3/locations/7/latest"]
    assert all(r.get_header("X-api-key") == "k" and t == 3 for r, t in sent)
