"""Reports on the energy that meters use."""

from datetime import datetime

from gridcast.operators.consumption import temperature_correlation


def test_a_meter_with_constant_use_has_no_correlation(spark):
    hours = [datetime(2020, 1, 1, h) for h in range(4)]
    rows = [("flat", t, 0.5) for t in hours] + [("rising", t, float(t.hour)) for t in hours]
    weather = spark.createDataFrame([(t, 2.0 * t.hour) for t in hours], "Timestamp timestamp_ntz, Temperature double")
    found = temperature_correlation(spark.createDataFrame(rows, "meter string, x_timestamp timestamp_ntz, t_kwh double"), weather)
    by_meter = {r["meter"]: (r["hours"], r["corr_temperature"]) for r in found.collect()}
    assert by_meter["flat"] == (4, None)
    assert by_meter["rising"][0] == 4 and abs(by_meter["rising"][1] - 1) < 1e-12
