"""Folders with one document per file, raw tables that take new fields, and views that follow them."""

import json

import pytest

from aerolake.operators.staging import create_staging_view
from aerolake.sources import landing

# Documents made up for the test.
OLD = {"meta": {"found": 1}, "results": [{"value": 2, "sensorsId": 5, "datetime": {"utc": "2026-03-01T05:00:00Z"}}]}
NEW = {"results": [{"value": 2.5, "flagInfo": {"hasFlags": True}}, {"flagInfo": {"hasFlags": False}}, {}],
       "meta": {"license": "CC", "terms": {"url": "u"}}}
NAME = "aq_snapshot_são_tomé_20260301_053007.json"


def test_staging_view_shows_the_rebuilt_raw_table(spark, small_dir, tmp_path):
    zone, raw = str(tmp_path / "zone"), str(tmp_path / "raw")
    snapshots = spark.read.parquet(f"{small_dir}/snapshots.parquet").where("size(results) > 0").orderBy("snapshot_name")
    landing.land_snapshots(snapshots.limit(3), zone)
    landing.build_raw_table(spark, zone, raw, "raw_of_test")
    create_staging_view(spark, "staged_of_test", "raw_of_test",
                        *(f"parquet.`{small_dir}/{t}.parquet`" for t in ("stations", "sensors")))
    before = spark.table("staged_of_test").count()
    landing.land_snapshots(snapshots.limit(3), zone)
    landing.build_raw_table(spark, zone, raw, "raw_of_test")
    assert spark.table("staged_of_test").count() == 2 * before > 0
