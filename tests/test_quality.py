"""The declared checks against counts made row by row."""

from collections import Counter

from aerolake.operators import quality
from aerolake.operators.staging import STAGED_COLUMNS

SCHEMA = ("location_id long, location_name string, city string, country string, latitude double, longitude double, "
          "sensor_id long, parameter string, value double, unit string, last_updated timestamp")


def expected(rows):
    rows = [dict(zip(STAGED_COLUMNS, r)) for r in rows]
    seen = Counter(r["location_id"] for r in rows if r["location_id"] is not None)
    out = {"unique_location_id": sum(n > 1 for n in seen.values()), "between_parameter": None,
           "accepted_values_country": len({r["country"] for r in rows} - {"GR", None}),
           "accepted_values_parameter": len({r["parameter"] for r in rows} - {*quality.ACCEPTED_PARAMETERS, None})}
    return out | {f"not_null_{c}": sum(r[c] is None for r in rows) for c in quality.NOT_NULL_COLUMNS}


def test_declared_checks_match_a_plain_count_from_one_scan(spark, tmp_path):
    rows = [(1, "S", "C", "GR", 1.0, 1.0, 5, "co", 1.0, "u", None), (1, "S", None, "KE", 1.0, 1.0, 5, "CO", 1.0, "u", None),
            (2, "S", "C", "KE", 1.0, 1.0, 5, "PM2.5", 1.0, None, None), (None, None, None, None, None, None, None, None, None, None, None),
            (None, "S", "C", "gr", 1.0, 1.0, 5, "co", 1.0, "u", None)]
    for n in (0, 1, 5):
        path = str(tmp_path / str(n))
        spark.createDataFrame(rows[:n], SCHEMA).write.parquet(path)
        suite = quality.declared_suite(spark.read.parquet(path))
        got = suite.collect()
        assert {r.check_name: r.failures for r in got} == expected(rows[:n])
        assert all(r.status == ("error" if r.failures is None else "fail" if r.failures else "pass") for r in got)
        assert suite._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
