"""Latest values and first readings kept by streams, from documents made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from aerolake.operators import mart
from aerolake.plans import materialize
from aerolake.sources import landing, versions
from aerolake.streaming import streams

AT = dt.datetime(2026, 3, 1, 6)


def document(name, hour, values):
    results = [({"utc": f"2026-03-01T{hour:02}:00:00Z", "local": None}, v, None, sensor, 1) for sensor, v in values.items()]
    return name, AT, None, results


def test_a_batch_writes_only_the_sensors_that_it_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MAX_LATEST_FOLDERS", 2)
    streams.prepare_streaming(spark)
    zone, out = str(tmp_path / "zone"), str(tmp_path / "latest")
    sensors = spark.createDataFrame([(1, "NO₂"), (2, "O₃")], "sensor_id long, pollutant string")
    batches = [document("a", 5, {1: 1.0, 2: 2.0, 3: 3.0}), document("b", 6, {2: 20.0}), document("c", 4, {3: 0.0, 4: 4.0})]
    written = []
    for batch in batches:
        landing.land_snapshots(spark.createDataFrame([batch], landing.SNAPSHOT_SCHEMA), zone)
        before = set(versions.folders_of(spark, out))
        query = streams.start_latest_values(streams.snapshot_stream(spark, zone), sensors, out, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
        new = set(versions.folders_of(spark, out)) - before
        written.append(versions.read_folders(spark, out, new, streams.LATEST_SCHEMA).count())
    assert written[:2] == [3, 1] and len(versions.folders_of(spark, out)) == 1  # the third was merged with all others
    got = {r.sensors_id: (r.pollutant, r.datetime_utc.hour, r.value) for r in streams.read_latest_values(spark, out).collect()}
    assert got == {1: ("NO₂", 5, 1.0), 2: ("O₃", 6, 20.0), 3: (None, 5, 3.0), 4: (None, 4, 4.0)}


def test_later_batches_find_their_time_range_before_deduplication(spark, tmp_path, monkeypatch):
    zone, out, plans, time_range = str(tmp_path / "zone"), str(tmp_path / "firsts"), [], mart.time_range

    def watched(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return time_range(rows)
    monkeypatch.setattr(mart, "time_range", watched)
    stations = spark.createDataFrame([(1, "S", "C", "GR")], "location_id long, location_name string, city string, country string")
    sensors = spark.createDataFrame([(1, "NO2", "u"), (2, "O3", "u")], "sensor_id long, parameter string, unit string")
    for batch in (document("a", 5, {1: 1.0}), document("b", 5, {1: 9.0, 2: 2.0})):
        landing.land_snapshots(spark.createDataFrame([batch], landing.SNAPSHOT_SCHEMA), zone)
        query = streams.start_dedupe_readings(streams.snapshot_stream(spark, zone), stations, sensors, out, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    assert sorted((r.sensor_id, r.value) for r in spark.read.parquet(out).collect()) == [(1, 1.0), (2, 2.0)]


def test_a_large_batch_is_deduplicated_in_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(materialize, "SORTED_BYTES", 50_000)
    zone, path, parts, load = str(tmp_path / "zone"), str(tmp_path / "mart"), [], mart.load_projected

    def watched(session, rows, *args, **named):
        parts.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return load(session, rows, *args, **named)
    monkeypatch.setattr(mart, "load_projected", watched)
    stations = spark.createDataFrame([(1, "S", "C", "GR")], "location_id long, location_name string, city string, country string")
    sensors = spark.createDataFrame([(1, "NO2", "u")], "sensor_id long, parameter string, unit string")
    # One document with 40,000 sensors, each reported twice; then readings without a station, time or known sensor.
    values = {sensor: float(sensor) for sensor in range(1, 40_001)}
    name, at, meta, results = document("a", 5, values)
    odd = [({"utc": None, "local": None}, 1.0, None, 1, 1), ({"utc": "2026-03-01T05:00:00Z", "local": None}, 1.0, None, 1, None)]
    landing.land_snapshots(spark.createDataFrame([(name, at, meta, results + results + odd)], landing.SNAPSHOT_SCHEMA), zone)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    query = streams.start_mart_load(streams.snapshot_stream(spark, zone), stations, sensors, path, str(tmp_path / "rejects"),
                                    str(tmp_path / "checkpoint"), "2026-06-01")
    query.awaitTermination()
    assert query.exception() is None and spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    assert sum(parts) == 80_002 and max(parts) < 40_000
    assert mart.read_mart(spark, path).count() == 40_000 and spark.read.parquet(str(tmp_path / "rejects")).count() == 2


def test_later_batches_unnest_their_documents_once(spark, tmp_path, monkeypatch):
    zone, out, plans, time_range = str(tmp_path / "zone"), str(tmp_path / "firsts"), [], mart.time_range

    def watched(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return time_range(rows)
    monkeypatch.setattr(mart, "time_range", watched)
    stations = spark.createDataFrame([(1, "S", "C", "GR")], "location_id long, location_name string, city string, country string")
    sensors = spark.createDataFrame([(1, "NO2", "u"), (2, "O3", "u")], "sensor_id long, parameter string, unit string")
    no_key = [({"utc": "not a time", "local": None}, 1.0, None, 1, 1), ({"utc": "2026-03-01T05:00:00Z", "local": None}, 1.0, None, 1, None)]
    name, at, meta, results = document("b", 5, {1: 9.0, 2: None, 7: 7.5, 8: 8.0})  # sensors 7 and 8 are unknown
    for batch in (document("a", 5, {1: 1.0, 7: 7.0}), (name, at, meta, results + results + no_key), ("c", at, meta, no_key), ("d", at, meta, None)):
        landing.land_snapshots(spark.createDataFrame([batch], landing.SNAPSHOT_SCHEMA), zone)
        query = streams.start_dedupe_readings(streams.snapshot_stream(spark, zone), stations, sensors, out, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    assert len(plans) == 3 and not any("Generate" in plan for plan in plans)
    got = {(r.sensor_id, r.parameter, r.value) for r in spark.read.parquet(out).collect()}
    assert got == {(1, "NO2", 1.0), (7, None, 7.0), (2, "O3", None), (8, None, 8.0)} and spark.read.parquet(out).count() == 4
