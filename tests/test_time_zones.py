"""Gap reports keep to wall-clock times, whatever the session's time zone."""

import pytest

from gridcast.operators.consumption import missing_hours, reading_gaps


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gaps_across_a_clock_change(zoned):
    rows = zoned.sql("""SELECT 'm' AS meter, CAST(a AS timestamp_ntz) AS _prev_time, CAST(b AS timestamp_ntz) AS x_timestamp
        FROM VALUES ('2021-11-07 00:50:00', '2021-11-07 01:23:00'), ('2021-11-07 01:50:00', '2021-11-07 02:23:00') AS t(a, b)""")
    assert [r["gap_minutes"] for r in reading_gaps(rows).collect()] == [33.0, 33.0]


def test_missing_hours(zoned):
    weather = zoned.sql("""SELECT CAST(t AS timestamp_ntz) AS Timestamp
        FROM VALUES ('2021-03-14 01:00:00'), ('2021-03-14 04:00:00') AS t(t)""")
    assert sorted(str(r[0]) for r in missing_hours(weather).collect()) == ["2021-03-14 02:00:00", "2021-03-14 03:00:00"]
