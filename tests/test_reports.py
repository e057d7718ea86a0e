"""Writing the report datasets, with and without readings."""

from aerolake import jobs
from aerolake.operators import reports
from aerolake.sources import tables
from tests.conftest import as_bag


def test_written_reports_hold_the_rows_of_their_queries(spark, small_dir, tmp_path):
    status = jobs.build_reports(spark, small_dir, output_dir=str(tmp_path))
    queries = {"time_series": jobs.time_series, "box_plot": jobs.box_stats, "latest_values": jobs.latest_by_pollutant}
    want = {name: query(spark, small_dir).collect() for name, query in queries.items()}
    for name, rows in want.items():
        assert as_bag(spark.read.parquet(str(tmp_path / name)).collect()) == as_bag(rows)
    assert as_bag(status.collect()) == as_bag([(name, len(rows), "ok") for name, rows in want.items()])


def test_reports_without_readings_are_empty_but_typed(spark, small_dir, tmp_path):
    status = jobs.build_reports(spark, small_dir, prefix="aq_snapshot_nowhereton_", output_dir=str(tmp_path))
    assert {tuple(r)[1:] for r in status.collect()} == {(0, "no_data")}
    datasets = reports.report_datasets(tables.snapshots(spark, small_dir), tables.sensors(spark, small_dir))
    for name, dataset in datasets.items():
        stored = spark.read.parquet(str(tmp_path / name))
        assert stored.count() == 0 and stored.dtypes == dataset.dtypes


def test_report_rows_come_in_time_order(spark, odd_dir):
    rows = [(r.datetime_utc is None, r.datetime_utc, r.sensors_id is None, r.sensors_id)
            for r in jobs.report_rows(spark, odd_dir).collect()]
    timed = [r for r in rows if not r[0] and not r[2]]
    assert timed == sorted(timed) and [r[0] for r in rows] == sorted(r[0] for r in rows)
