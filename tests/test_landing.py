"""Landing-zone naming, decoding and ingest outcomes on replies built here.

All reply bodies below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F
from aerolake.sources import landing

AT = dt.datetime(2026, 3, 4, 5, 6, 7)
DOC = {"meta": {"name": "api", "website": "w", "page": 1, "limit": 100, "found": 1},
       "results": [{"datetime": {"utc": "2026-03-04T05:00:00Z", "local": "2026-03-04T10:30:00+05:30"},
                    "value": 1.5, "coordinates": {"latitude": 1.0, "longitude": 2.0},
                    "sensorsId": 7, "locationsId": 9}]}
REPLIES = "request_id long, city string, location_id long, requested_at timestamp, http_status int, body string"


def replies(spark):
    ok = json.dumps(DOC, indent=4, ensure_ascii=False)
    return spark.createDataFrame([
        (1, "São Paulo Centro", 9, AT, 200, ok),
        (2, "X", 9, AT, 200, ok[:40]),                                   # truncated
        (3, "X", 9, AT, 200, json.dumps({"meta": DOC["meta"], "results": []})),
        (4, "X", 9, AT, 429, '{"detail": "too many requests"}'),
        (5, "X", 9, AT, None, None),                                     # timeout
        (6, "X", 9, AT, 200, json.dumps({"meta": DOC["meta"]})),         # no results
        (7, "X", 9, AT, 500, "<html>error</html>"),
    ], REPLIES)


def test_ingest_outcomes_classify_every_reply(spark):
    got = {r.request_id: (r.ok, r.n_readings, r.error)
           for r in landing.ingest_outcomes(replies(spark)).collect()}
    assert got == {1: (True, 1, None), 2: (False, None, "malformed"), 3: (False, None, "empty"),
                   4: (False, None, "status 429"), 5: (False, None, "timeout"),
                   6: (False, None, "empty"), 7: (False, None, "status 500")}


def test_snapshot_name_keeps_unicode_and_round_trips(spark):
    row = landing.ingest_outcomes(replies(spark)).where("request_id = 1").collect()[0]
    assert row.snapshot_name == "aq_snapshot_são_paulo_centro_20260304_050607.json"
    parsed = landing.parse_snapshot_names(
        spark.createDataFrame([(row.snapshot_name,), ("other.json",)], "snapshot_name string")).collect()
    got = {r.snapshot_name: (r.slug, r.fetched_at) for r in parsed}
    assert got == {row.snapshot_name: ("são_paulo_centro", AT), "other.json": (None, None)}


def test_landed_document_reads_back_with_the_fixed_schema(spark, tmp_path):
    zone = str(tmp_path / "landing")
    outcomes = landing.ingest_outcomes(replies(spark))
    landing.land_documents(landing.landed_documents(outcomes), zone)
    back = landing.scan_landing_zone(spark, zone).collect()
    assert len(back) == 1
    assert back[0].results[0].sensorsId == 7 and back[0].meta.found == 1
    assert back[0].results[0].datetime.local == "2026-03-04T10:30:00+05:30"
    assert back[0].snapshot_name.startswith("aq_snapshot_são_paulo") and back[0].landed_at == AT
    encoded = landing.encode_snapshots(spark.createDataFrame(back)).collect()[0].body
    assert json.loads(encoded)["results"] == DOC["results"]


def test_resolve_locations_takes_first_match_and_drops_failures(spark):
    rows = [
        (1, "A", AT, 200, json.dumps({"results": [{"locationsId": 5, "name": "a"}, {"locationsId": 6}]})),
        (2, "B", AT, 200, json.dumps({"results": [{"id": 8, "name": "b"}]})),   # only id
        (3, "C", AT, 200, json.dumps({"results": [{"id": 0}]})),                 # id 0
        (4, "D", AT, 200, json.dumps({"results": []})),
        (5, "E", AT, 429, json.dumps({"detail": "slow down"})),
        (6, "F", AT, 200, '{"results": [{"id": 1'),                              # truncated
        (7, "G", AT, None, None),
    ]
    df = spark.createDataFrame(rows, "lookup_id long, city string, requested_at timestamp, "
                                     "http_status int, body string")
    got = sorted((r.lookup_id, r.location_id) for r in landing.resolve_locations(df).collect())
    assert got == [(1, 5), (2, 8)]


def test_first_of_repolls_keeps_earliest_arrival(spark):
    docs = spark.createDataFrame([
        ("b", AT, None, [(("u", "l"), 1.0, (1.0, 2.0), 7, 9)]),
        ("a", AT, None, [(("u", "l"), 1.0, (1.0, 2.0), 7, 9)]),
        ("c", AT - dt.timedelta(days=1), None, [(("u", "l"), 2.0, None, 7, 9)]),
        ("d", AT, None, []),
    ], landing.SNAPSHOT_SCHEMA)
    got = sorted((r.snapshot_name, r.repolls) for r in landing.first_of_repolls(docs).collect())
    assert got == [("a", 2), ("c", 1)]


def test_landed_snapshots_scan_back_unchanged(spark, small_dir, tmp_path):
    from aerolake.sources import tables
    zone = str(tmp_path / "zone")
    snaps = tables.snapshots(spark, small_dir)
    landing.land_snapshots(snaps, zone)
    back = landing.scan_landing_zone(spark, zone)
    assert back.exceptAll(snaps).isEmpty() and snaps.exceptAll(back).isEmpty()


def test_extra_reply_fields_reach_an_inferred_scan(spark, tmp_path):
    zone = str(tmp_path / "zone")
    body = json.dumps({**DOC, "license": "made up licence text\nline two"}, indent=2)
    df = spark.createDataFrame([(1, "A b", 9, AT, 200, body)], REPLIES)
    landing.land_documents(landing.landed_documents(landing.ingest_outcomes(df)), zone)
    inferred = landing.scan_landing_zone(spark, zone, infer=True).collect()[0]
    assert inferred.license == "made up licence text\nline two"
    fixed = landing.scan_landing_zone(spark, zone).collect()[0]
    assert fixed.results[0].value == 1.5


def test_landing_zone_is_compressed_and_takes_only_new_copies(spark, tmp_path):
    zone = tmp_path / "zone"
    docs = landing.landed_documents(landing.ingest_outcomes(replies(spark)))
    other = docs.withColumn("snapshot_name", F.lit("aq_snapshot_other_20260304_050607.json"))
    for batch in (docs, docs, docs.unionByName(docs).unionByName(other)):
        landing.land_documents(batch, str(zone))
    names = sorted(r.snapshot_name for r in landing.scan_landing_zone(spark, str(zone)).collect())
    assert names == ["aq_snapshot_other_20260304_050607.json"] + 2 * ["aq_snapshot_são_paulo_centro_20260304_050607.json"]
    files = list(zone.rglob("part-*"))
    assert files and all(f.suffix == ".gz" for f in files)


def test_lines_are_not_sorted_to_be_written_by_date(spark, tmp_path, monkeypatch):
    spark.sql(f"CREATE TABLE lines_by_date (value STRING, fetch_date DATE) USING parquet PARTITIONED BY (fetch_date) LOCATION '{tmp_path}/t'")
    insert = "EXPLAIN INSERT INTO lines_by_date SELECT string(id), date_add(DATE'2026-03-01', int(id % 90)) FROM range(1000)"
    entered, kept_open = [], landing.files_kept_open

    def watched(session):
        entered.append(session)
        return kept_open(session)
    monkeypatch.setattr(landing, "files_kept_open", watched)
    try:
        with kept_open(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE lines_by_date")
    landing.land_snapshots(spark.createDataFrame([("a", AT, None, [])], landing.SNAPSHOT_SCHEMA), str(tmp_path / "zone"))
    assert len(entered) == 1
