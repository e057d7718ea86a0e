"""Completing the station dimension, on rows and replies made up for the test."""

import datetime as dt
import json

import pytest

from aerolake.operators import dimensions
from aerolake.sources import versions
from tests.test_landing import DOC

AT = dt.datetime(2026, 3, 4, 5, 6, 7)
SNAPSHOT = ("snapshot_name string, landed_at timestamp, results array<struct<datetime:struct<utc:string,local:string>,"
            "value:double,coordinates:struct<latitude:double,longitude:double>,sensorsId:bigint,locationsId:bigint>>")


def reading(station, hour, latitude, longitude):
    return {**DOC["results"][0], "locationsId": station, "datetime": {"utc": f"2026-03-04T{hour:02}:00:00Z", "local": None},
            "coordinates": {"latitude": latitude, "longitude": longitude}}


def search(number, city, minutes, *matches):
    body = json.dumps({"results": [{"id": i, "name": name} for i, name in matches]})
    return number, city, AT + dt.timedelta(minutes=minutes), 200, body


@pytest.fixture
def inputs(spark):
    snapshots = spark.createDataFrame([
        ("a", AT, [reading(1, 1, 10.0, 20.0), reading(2, 1, 11.0, 21.0), reading(3, 1, None, 5.0)]),
        ("b", AT, [reading(1, 2, 12.0, 22.0), reading(2, 2, None, 23.0), reading(4, 1, 1.0, 1.0), reading(None, 1, 0.0, 0.0)]),
        ("c", AT, None)], SNAPSHOT)
    lookups = spark.createDataFrame([
        search(1, " Old ", 0, (2, "Old name"), (3, "Third")),
        search(2, " New Town ", 5, (9, "Never reports"), (2, "New name"), (2, "Second match")),
        search(3, "X", 9, (2, None)),
        (4, "X", AT, 200, '{"results": [{"id": 4'),
        (5, "X", AT, 500, '{"results": [{"id": 4, "name": "Failed"}]}')],
        "lookup_id long, city string, requested_at timestamp, http_status int, body string")
    return snapshots, lookups


def table(spark, path):
    return sorted(tuple(r) for r in versions.read_version(spark, path, dimensions.STATION_SCHEMA).collect())


def test_reported_stations_are_named_by_searches_and_placed_by_readings(spark, tmp_path, inputs):
    path = str(tmp_path / "stations")
    versions.replace_table(spark.createDataFrame(
        [(1, "First ", "A", "GR", None, 7.0), (5, "Silent", "B", None, None, None)], dimensions.STATION_SCHEMA), path)
    dimensions.complete_stations(spark, path, *inputs, str(tmp_path / "unnamed"))
    want = [(1, "First ", "A", "GR", 12.0, 22.0), (2, "New name", "New Town", None, 11.0, 21.0),
            (3, "Third", "Old", None, None, None), (5, "Silent", "B", None, None, None)]
    assert table(spark, path) == want
    assert [r.location_id for r in spark.read.parquet(str(tmp_path / "unnamed")).collect()] == [4]

    dimensions.complete_stations(spark, path, *inputs, str(tmp_path / "again"))
    assert table(spark, path) == want


def test_a_failed_run_leaves_the_old_dimension(spark, tmp_path, inputs, monkeypatch):
    path = str(tmp_path / "stations")
    versions.replace_table(spark.createDataFrame([(1, "First", "A", "GR", 1.0, 7.0)], dimensions.STATION_SCHEMA), path)

    def stop(*args):
        raise RuntimeError("stopped")
    monkeypatch.setattr(versions, "publish", stop)
    with pytest.raises(RuntimeError):
        dimensions.complete_stations(spark, path, *inputs, str(tmp_path / "unnamed"))
    assert table(spark, path) == [(1, "First", "A", "GR", 1.0, 7.0)]
