"""Sums over hours, days and months share one order of the rows, so that a task holds them sorted once."""

from gridcast.operators.series import chunk_layout
from gridcast.operators.targets import period_columns
from gridcast.plans.series import SERIES


def row_sorts(spark, **sums) -> int:
    numbered = spark.createDataFrame([], "meter string, x_timestamp timestamp_ntz, t_kwh double, seq long")
    found = period_columns(chunk_layout(numbered.repartition(2), SERIES, lookback=0), ["hour", "day", "month"], **sums)
    plan = found._jdf.queryExecution().executedPlan().toString()
    return sum("Sort [" in line and "seq#" in line for line in plan.splitlines())


def test_rest_of_all_periods_takes_one_sort(spark):
    assert row_sorts(spark) == 1


def test_running_totals_of_all_periods_take_one_sort(spark):
    assert row_sorts(spark, remaining=False, running=True) == 1
