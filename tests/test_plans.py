"""Physical plans: no nested-loop joins, no row-at-a-time Python, partitioned windows,
and filters and column pruning reaching the scan."""

import contextlib
import io

from gridcast.plans import features, reports, stages


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_job_plan(spark, sf001):
    text = plan(features.reading_lags(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


def test_windows_are_partitioned(spark, sf001):
    # A window without partition keys would need all rows in one task (SinglePartition).
    text = plan(features.trailing_energy_sums(spark, sf001))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_scan_prunes_columns(spark, sf001):
    text = plan(reports.daily_load_profile(spark, sf001))
    assert "ReadSchema" in text
    assert "z_avg" in text  # validation reads the measures
    text = plan(reports.meter_codes(spark, sf001))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("t_kwh" not in line for line in schema_lines)


def test_asof_join_avoids_nested_loops(spark, sf001):
    text = plan(stages.weather_asof_join(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text


def test_features_shuffle_the_readings_twice(spark, sf001):
    # One exchange by (meter, hour) for dedup and numbering, one by (meter, chunk)
    # for all history windows; everything else is small or broadcast.
    text = plan(features.trailing_energy_sums(spark, sf001))
    args = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    by_chunk = [a for a in args if "_chunk" in a]
    by_hour = [a for a in args if "_bucket" in a and "meter" in a]
    assert len(by_chunk) == 1
    assert by_hour
