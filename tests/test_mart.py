"""Mart key rules, deduplication, loads and upserts on small rows built here."""

import datetime as dt
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aerolake.operators import mart
from aerolake.plans.materialize import materialize, stored_rows
from aerolake.sources import versions
from tests.conftest import as_bag

T0 = dt.datetime(2026, 3, 1, 5, 0)
T1 = dt.datetime(2026, 3, 1, 6, 0)
RUN = dt.date(2026, 6, 1)
STAGED = ("location_id long, location_name string, city string, country string, "
          "latitude double, longitude double, sensor_id long, parameter string, value double, "
          "unit string, last_updated timestamp, snapshot_name string, landed_at timestamp, "
          "position int")


def staged(spark, rows):
    full = [(loc, "S", "C", "GR", 1.0, 2.0, sid, par, val, "u", ts, name, landed, pos)
            for (loc, sid, par, val, ts, name, landed, pos) in rows]
    return spark.createDataFrame(full, STAGED)


def stored_mart(spark, rows):
    full = [(RUN, loc, "S", "C", "GR", par, val, "u", ts, ts.date() if ts else None)
            for (loc, par, val, ts) in rows]
    return spark.createDataFrame(
        full, "run_date date, location_id long, location_name string, city string, "
              "country string, parameter string, value double, unit string, "
              "last_updated timestamp, reading_date date")


def test_not_in_logic_for_null_parameters(spark):
    stored = stored_mart(spark, [(1, "NO2", 1.0, T0), (2, None, 1.0, T0), (3, "CO", 1.0, T0),
                                 (None, "O3", 1.0, T0), (4, "O3", 1.0, None)])
    batch = mart.mart_projection(staged(spark, [
        (1, 10, "NO2", 2.0, T0, "a", T0, 0),   # same key: blocked
        (1, 11, "O3", 2.0, T0, "a", T0, 1),    # other parameter: passes
        (2, 12, "CO", 2.0, T0, "a", T0, 2),    # stored NULL parameter blocks all
        (3, 13, None, 2.0, T0, "a", T0, 3),    # incoming NULL blocked by any stored row
        (3, 14, "CO", 2.0, T1, "a", T0, 4),    # other time: passes
        (5, 15, "O3", 2.0, T0, "a", T0, 5),    # stored NULL station blocks nothing
        (4, 16, "O3", 2.0, T0, "a", T0, 6),    # stored NULL time blocks nothing
        (5, 15, "O3", 2.0, T0, "b", T1, 0),    # repeat of an unseen key: kept too
    ]), RUN)
    got = sorted((r.location_id, r.parameter, r.last_updated)
                 for r in mart.unseen_readings(batch, stored).collect())
    assert got == sorted([(1, "O3", T0), (3, "CO", T1), (5, "O3", T0), (5, "O3", T0), (4, "O3", T0)])
    plan = mart.unseen_readings(batch, stored)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan


def test_dedupe_keeps_earliest_arrival_and_unknown_sensors_apart(spark):
    rows = staged(spark, [
        (1, 10, "NO2", 2.0, T0, "b", T0, 0),
        (1, 10, "NO2", 3.0, T0, "a", T0, 0),   # same landing time, earlier name wins
        (1, 10, "NO2", 4.0, T0, "a", T1, 0),
        (1, 20, None, 5.0, T0, "a", T0, 1),
        (1, 21, None, 6.0, T0, "a", T0, 2),    # another unknown sensor stays
        (None, 22, "CO", 1.0, T0, "a", T0, 3),  # no station: left out
    ])
    got = sorted((r.sensor_id, r.value) for r in
                 mart.dedupe_readings(rows, ["sensor_id", "value"]).collect())
    assert got == [(10, 3.0), (20, 5.0), (21, 6.0)]


def test_load_appends_unseen_keys_once_and_rejects_null_keys(spark, tmp_path):
    path, rejects = str(tmp_path / "mart"), str(tmp_path / "rejects")
    mart.write_mart(stored_mart(spark, [(1, "NO2", 1.0, T0)]), path, "overwrite")
    batch = staged(spark, [
        (1, 10, "NO2", 9.0, T0, "a", T0, 0),   # stored: the stored value stays
        (1, 11, "O3", 2.0, T0, "a", T0, 1),
        (1, 11, "O3", 2.0, T0, "a", T0, 1),    # copy: both appended without dedupe
        (None, 12, "CO", 2.0, T0, "a", T0, 2),
        (1, 13, "CO", 2.0, None, "a", T0, 3),
    ])
    for _ in range(2):   # the second run is a restart after completion
        mart.load_mart(spark, batch, path, RUN, rejects_path=rejects)
    got = sorted((r.parameter, r.value) for r in mart.read_mart(spark, path).collect())
    assert got == [("NO2", 1.0), ("O3", 2.0), ("O3", 2.0)]
    reasons = sorted(r.reason for r in spark.read.parquet(rejects).collect())
    assert reasons == ["no_station", "no_time"]


def test_a_first_batch_without_accepted_rows_leaves_a_mart_that_loads(spark, tmp_path):
    path = str(tmp_path / "mart")
    mart.load_mart(spark, staged(spark, [(None, 12, "CO", 2.0, T0, "a", T0, 2)]), path, RUN)
    assert mart.read_mart(spark, path).count() == 0
    mart.load_mart(spark, staged(spark, [(1, 12, "CO", 2.0, T0, "a", T0, 2)]), path, RUN)
    assert mart.read_mart(spark, path).count() == 1


def test_a_time_that_occurs_twice_in_local_time_is_loaded_once(spark, tmp_path, monkeypatch):
    """Clocks in Athens go back on 2026-10-25 at 01:00 UTC."""
    monkeypatch.setenv("TZ", "Europe/Athens")
    time.tzset()
    try:
        path = str(tmp_path / "mart")
        at = F.lit("2026-10-25 01:30:00").cast("timestamp")
        batch = staged(spark, [(1, 12, "CO", 2.0, T0, "a", T0, 2)]).withColumn("last_updated", at)
        for _ in range(2):
            mart.load_mart(spark, batch, path, RUN)
        assert mart.read_mart(spark, path).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_deduplicated_load_equals_across_batch_boundaries(spark, tmp_path):
    rows = [(1, 10 + i % 3, ["NO2", "O3", "CO"][i % 3], float(i), T0 + dt.timedelta(hours=i % 4),
             f"n{i:02d}", T0 + dt.timedelta(minutes=i), 0) for i in range(24)]
    one, split = str(tmp_path / "one"), str(tmp_path / "split")
    mart.load_mart(spark, staged(spark, rows), one, RUN, dedupe=True)
    mart.load_mart(spark, staged(spark, rows[:9]), split, RUN, dedupe=True)
    mart.load_mart(spark, staged(spark, rows[9:]), split, RUN, dedupe=True)
    a = sorted(tuple(r) for r in mart.read_mart(spark, one).collect())
    b = sorted(tuple(r) for r in mart.read_mart(spark, split).collect())
    assert a == b and len(a) == 12


def test_upsert_replaces_matching_keys_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "mart")
    mart.write_mart(stored_mart(spark, [(1, "NO2", 1.0, T0), (1, "O3", 1.0, T0),
                                        (2, "CO", 1.0, T1)]), path, "overwrite")
    batch = staged(spark, [
        (1, 10, "NO2", 7.0, T0, "a", T0, 0),
        (1, 10, "NO2", 8.0, T0, "b", T0, 0),   # later arrival: this revision wins
        (3, 12, "SO2", 2.0, T1, "a", T0, 1),
    ])
    for _ in range(2):
        mart.upsert_mart(spark, batch, path, RUN)
    got = sorted((r.location_id, r.parameter, r.value) for r in mart.read_mart(spark, path).collect())
    assert got == [(1, "NO2", 8.0), (1, "O3", 1.0), (2, "CO", 1.0), (3, "SO2", 2.0)]


def test_upsert_finds_stored_rows_whatever_their_reading_date(spark, tmp_path):
    path = str(tmp_path / "mart")
    wrong = stored_mart(spark, [(1, "NO2", 1.0, T0), (1, "NO2", 2.0, T0), (2, "CO", 3.0, T1), (2, "CO", 4.0, None)])
    wrong = wrong.withColumn("reading_date", F.when(F.col("value") != 2, F.lit(dt.date(2020, 1, 1))))
    mart.write_mart(wrong, path, "overwrite")
    mart.upsert_mart(spark, staged(spark, [(1, 10, "NO2", 7.0, T0, "a", T0, 0)]), path, RUN)
    got = sorted((r.value, str(r.reading_date)) for r in mart.read_mart(spark, path).collect())
    assert got == [(3.0, "2020-01-01"), (4.0, "2020-01-01"), (7.0, "2026-03-01")]


def test_load_stores_the_origin_of_rejects_only(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(mart, "stored_rows", lambda df: kept.append(stored_rows(df)) or kept[-1])
    batch = staged(spark, [(1, 10, "CO", 1.0, T0, "a", T0, 0), (None, 12, "CO", 2.0, T0, "b", T1, 3)])
    mart.load_mart(spark, batch, str(tmp_path / "mart"), RUN, rejects_path=str(tmp_path / "rejects"))
    rows = {r.location_id: (r.sensor_id, r.landed_at, r.snapshot_name, r.position) for r in kept[0].collect()}
    assert rows == {1: (None, None, None, None), None: (12, T1, "b", 3)}


def test_equal_rejects_of_two_documents_are_both_kept(spark, tmp_path):
    path, rejects = str(tmp_path / "mart"), str(tmp_path / "rejects")
    for name in ("a", "b", "b"):
        mart.load_mart(spark, staged(spark, [(None, 12, "CO", 2.0, T0, name, T0, 0)]), path, RUN, rejects_path=rejects)
    assert sorted(r.snapshot_name for r in spark.read.parquet(rejects).collect()) == ["a", "b"]


@pytest.mark.parametrize("write", ["load_mart", "upsert_mart", "backfill"])
@pytest.mark.parametrize("stop_in", ["store", "publish"])
def test_a_stopped_write_leaves_the_old_mart_and_can_be_repeated(spark, tmp_path, monkeypatch, write, stop_in):
    """The write stops while it stores rows, after some files are there, or before it publishes them."""
    day = T0.date()
    batch = staged(spark, [(1, i, f"p{i}", float(i), T0 + dt.timedelta(hours=i), "a", T0, i) for i in range(30)])
    old = stored_mart(spark, [(1, "p3", 99.0, T0 + dt.timedelta(hours=3)), (2, "CO", 1.0, T1 - dt.timedelta(days=9))])

    def run(path):
        if write == "backfill":
            mart.backfill_days(spark, batch, path, day, day, RUN)
        else:
            getattr(mart, write)(spark, batch, path, RUN)

    def rows(path):
        return sorted(map(tuple, mart.read_mart(spark, path).collect()))
    stopped, complete = str(tmp_path / "stopped"), str(tmp_path / "complete")
    for path in (stopped, complete):
        mart.write_mart(old, path, "overwrite")
    before = rows(stopped)
    store = versions.store

    def stop(*args):
        if stop_in == "store":
            store(args[0].limit(5), *args[1:])
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(versions, stop_in, stop)
        with pytest.raises(InterruptedError):
            run(stopped)
    assert rows(stopped) == before
    run(stopped), run(complete)
    assert rows(stopped) == rows(complete) != before
    run(stopped)
    assert rows(stopped) == rows(complete)


def test_a_version_without_its_mark_of_completion_does_not_count(spark, tmp_path):
    path = str(tmp_path / "mart")
    mart.write_mart(stored_mart(spark, [(1, "NO2", 1.0, T0)]), path, "overwrite")
    versions.publish(spark, path, [])
    (tmp_path / "mart/versions/version=2/_SUCCESS").unlink()
    assert mart.read_mart(spark, path).count() == 1
    mart.write_mart(stored_mart(spark, [(1, "O3", 1.0, T0)]), path, "append")
    assert versions.current_version(spark, path) == 3
    assert mart.read_mart(spark, path).count() == 2 and mart.read_mart(spark, path, version=1).count() == 1


def test_repair_keeps_the_first_of_each_key_and_corrects_dates(spark, tmp_path):
    path = str(tmp_path / "mart")
    rows = stored_mart(spark, [(1, "NO2", 1.0, T0), (1, "NO2", 2.0, T0), (1, "NO2", 2.0, T0), (1, None, 3.0, T0),
                               (1, None, 3.0, T0), (2, "CO", 4.0, T1), (2, "CO", 5.0, None), (3, "CO", 6.0, T1)])
    rows = (rows.withColumn("run_date", F.when(F.col("value") == 2, F.lit(dt.date(2026, 5, 1))).otherwise(F.col("run_date")))
            .withColumn("reading_date", F.when(F.col("value").isin(4, 5), F.lit(dt.date(2020, 1, 1))).otherwise(F.col("reading_date"))))
    mart.write_mart(rows.where("value != 6"), path, "overwrite")
    mart.write_mart(rows.where("value = 6"), path, "append")
    untouched = set(versions.folders_of(spark, path))
    for run in range(2):
        mart.repair_mart(spark, path, str(tmp_path / f"removed{run}"))
        got = sorted((r.value, str(r.reading_date)) for r in mart.read_mart(spark, path).collect())
        assert got == [(2.0, "2026-03-01"), (3.0, "2026-03-01"), (3.0, "2026-03-01"), (4.0, "2026-03-01"), (5.0, "None"),
                       (6.0, "2026-03-01")]
    removed = [sorted(r.value for r in spark.read.parquet(str(tmp_path / f"removed{run}")).collect()) for run in range(2)]
    assert removed == [[1.0, 2.0], []]
    assert versions.current_version(spark, path) == 3 and untouched & set(versions.folders_of(spark, path))


def test_load_counts_add_up(spark):
    stored = stored_mart(spark, [(1, "NO2", 1.0, T0)])
    batch = staged(spark, [(1, 10, "NO2", 2.0, T0, "a", T0, 0), (1, 11, "O3", 2.0, T0, "a", T0, 1),
                           (None, 12, "CO", 2.0, T0, "a", T0, 2)])
    row = mart.load_counts(batch, stored, RUN).collect()[0]
    assert (row.staged, row.rejected, row.skipped, row.appended) == (3, 1, 1, 1)


def test_latest_stored_value_prefers_latest_run_then_greatest_value(spark):
    df = stored_mart(spark, [(1, "NO2", 1.0, T0), (1, "NO2", None, T1), (1, "NO2", 3.0, T1)])
    df = df.unionByName(stored_mart(spark, [(1, "NO2", 2.0, T1)])
                        .withColumn("run_date", F.lit(dt.date(2026, 5, 1))))
    row = mart.latest_stored_values(df).collect()[0]
    assert (row.last_updated, row.value, row.n_latest) == (T1, 3.0, 3)


def test_counts_of_a_daily_replay_match_loads_done_row_by_row(spark, tmp_path):
    stations = spark.createDataFrame([(1, "S", "C", "GR")], "location_id long, location_name string, city string, country string")
    names = {10: "NO2", 11: "O3"}  # sensor 12 is unknown, so its parameter is NULL
    sensors = spark.createDataFrame([(k, v, "u") for k, v in names.items()], "sensor_id long, parameter string, unit string")
    landed = {  # day of landing: (station, sensor, hour of reading) of each document
        1: [[(1, 10, 1), (1, 11, 1)], [(1, 10, 1), (None, 10, 1)]],
        2: [[(1, 12, 1), (1, 12, 2), (1, 12, 2)], [(1, 10, 3), (1, 10, None)]],
        3: [[], None],
        4: [[(1, 10, 2), (1, 11, 3), (1, 11, 4)]],
    }

    def time(hour):
        return None if hour is None else f"2026-03-01T{hour:02}:00:00Z"
    documents = [(f"{day}-{i}", dt.datetime(2026, 3, day, 12), None if rows is None else
                  [((time(hour), None), 1.0, (1.0, 2.0), sensor, station) for station, sensor, hour in rows])
                 for day, batch in landed.items() for i, rows in enumerate(batch)]
    snapshots = spark.createDataFrame(
        documents, "snapshot_name string, landed_at timestamp, results array<struct<datetime:struct<utc:string,local:string>,"
                   "value:double,coordinates:struct<latitude:double,longitude:double>,sensorsId:bigint,locationsId:bigint>>")
    before = stored_mart(spark, [(1, "O3", 5.0, dt.datetime(2026, 3, 1, 4))])
    path = str(tmp_path / "mart")
    mart.write_mart(before, path, "overwrite")
    mart.replay_daily_loads(spark, snapshots, stations, sensors, path, str(tmp_path / "days"))

    stored, want = {(1, "O3", 4)}, []
    for day, batch in landed.items():
        rows = [r for document in batch for r in document or []]
        keyed = [(s, names.get(n), h) for s, n, h in rows if s is not None and h is not None]
        new = [k for k in keyed if not any(k[0] == s and k[2] == h and (k[1] == p or None in (k[1], p)) for s, p, h in stored)]
        stored |= set(new)
        want.append((dt.date(2026, 3, day), len(rows), len(rows) - len(keyed), len(keyed) - len(new), len(new)))
    got = mart.daily_load_counts(snapshots, before, mart.read_mart(spark, path))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_daily_replay_judges_all_days_at_once_and_publishes_each(spark, tmp_path):
    chance = random.Random(7)
    stations = spark.createDataFrame([(1, "S", "C", "GR")], "location_id long, location_name string, city string, country string")
    names = {10: "NO2", 11: "O3"}  # sensor 12 is unknown, so its parameter is NULL
    sensors = spark.createDataFrame([(k, v, "u") for k, v in names.items()], "sensor_id long, parameter string, unit string")
    # (day of landing, sensor, hour of reading), made up for the test
    rows = [(chance.randint(1, 6), chance.choice([10, 10, 11, 11, 12]), chance.randint(0, 23)) for _ in range(150)]
    snapshots = spark.createDataFrame(
        [(str(i), dt.datetime(2026, 3, day, 12), [((f"2026-03-01T{hour:02}:00:00Z", None), 1.0, None, sensor, 1)])
         for i, (day, sensor, hour) in enumerate(rows)],
        "snapshot_name string, landed_at timestamp, results array<struct<datetime:struct<utc:string,local:string>,"
        "value:double,coordinates:struct<latitude:double,longitude:double>,sensorsId:bigint,locationsId:bigint>>")
    known = {("O3", 0), ("O3", 1), (None, 2)}
    path = str(tmp_path / "mart")
    mart.write_mart(stored_mart(spark, [(1, p, 5.0, dt.datetime(2026, 3, 1, h)) for p, h in known]), path, "overwrite")

    sc = spark.sparkContext
    sc.setJobGroup("replay", "replay")
    days = mart.replay_daily_loads(spark, snapshots, stations, sensors, path, str(tmp_path / "days"))
    jobs = len(sc.statusTracker().getJobIdsForGroup("replay"))
    sc.setJobGroup("other", "other")
    assert jobs < 4 * len(days)

    start = versions.current_version(spark, path) - len(days)
    size, want = mart.read_mart(spark, path, start).count(), []
    assert size == len(known)
    for version, day in enumerate(days, start + 1):
        new = [(names.get(s), h) for d, s, h in rows if d == day.day
               and not any(h == k and (names.get(s) == p or None in (names.get(s), p)) for p, k in known)]
        known |= set(new)
        want += [(day, p, h) for p, h in new]
        got = [(r.run_date, r.parameter, r.last_updated.hour) for r in mart.read_mart(spark, path, version).collect()]
        assert as_bag(g for g in got if g[0] in days) == as_bag(want) and len(got) == size + len(want)


def test_stored_keys_are_not_gathered_before_the_key_test(spark):
    stored = stored_mart(spark, [(1, "NO2", 1.0, T0), (1, "NO2", 2.0, T0)])
    batch = stored_mart(spark, [(1, "NO2", 1.0, T0), (1, "O3", 1.0, T0)])
    new = mart.unseen_readings(batch, stored)
    assert [r.parameter for r in new.collect()] == ["O3"]
    assert "Aggregate" not in new._jdf.queryExecution().executedPlan().toString()


def test_stored_batch_takes_less_than_half_of_a_checkpoint(spark):
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def size():
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    rows = spark.range(20_000).selectExpr("id", "'a name of a station' AS name", "if(id % 2 = 0, NULL, 1.5D) AS value").coalesce(1)
    sizes = [size()]
    for keep in (materialize, stored_rows):
        assert as_bag(keep(rows).where("id < 3").collect()) == as_bag(rows.where("id < 3").collect())
        sizes.append(size())
    assert 0 < 2 * (sizes[2] - sizes[1]) < sizes[1] - sizes[0]


def test_daily_versions_are_published_in_order_by_a_few_jobs(spark, tmp_path):
    path = str(tmp_path / "mart")
    mart.write_mart(stored_mart(spark, [(1, "NO2", 1.0, T0)]), path, "overwrite")
    first = versions.folders_of(spark, path)
    writes = [[f"load=made-up-{day}/reading_date=2026-03-01"] if day % 3 else [] for day in range(30)]
    sc = spark.sparkContext
    sc.setJobGroup("publish", "publish")
    versions.publish_each(spark, path, writes)
    jobs = len(sc.statusTracker().getJobIdsForGroup("publish"))
    sc.setJobGroup("other", "other")
    assert jobs < 10 and versions.current_version(spark, path) == 31
    for day in (0, 1, 17, 29):
        assert sorted(versions.folders_of(spark, path, day + 2)) == sorted(first + sum(writes[:day + 1], []))


def test_deduplicated_load_finds_its_time_range_before_deduplication(spark, tmp_path, monkeypatch):
    path, plans, time_range = str(tmp_path / "mart"), [], mart.time_range
    mart.write_mart(stored_mart(spark, [(1, "NO2", 1.0, T0)]), path, "overwrite")
    batch = stored_mart(spark, [(1, "NO2", 2.0, T0), (1, "O3", 1.0, T0), (1, "O3", 2.0, T0)]).selectExpr(
        "*", "1L AS sensor_id", "last_updated AS landed_at", "'a' AS snapshot_name", "cast(value AS int) AS position")

    def watched(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return time_range(rows)
    monkeypatch.setattr(mart, "time_range", watched)
    mart.load_projected(spark, batch, path, dedupe=True)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    assert as_bag((r.parameter, r.value) for r in mart.read_mart(spark, path).collect()) == as_bag([("NO2", 1.0), ("O3", 1.0)])
