"""Large series are dealt to more tasks, so that the memory of one doesn't grow with the table."""

import re

from gridcast.operators import series
from gridcast.operators.series import BUCKET, CHUNK, chunk_layout
from gridcast.plans import features, stages
from gridcast.plans.series import SERIES
from gridcast.sources.readings import load_raw


def exchanges(df, *columns: str) -> int:
    """Shuffles of rows by these columns into at least 40 partitions."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"hashpartitioning\((.*?), (\d+)\), REPARTITION_BY_NUM", plan)
    return sum(re.sub(r"#\d+L?", "", keys) == ", ".join(columns) and int(tasks) >= 40 for keys, tasks in found)


def test_tasks_follow_the_number_of_rows(spark, sf001, monkeypatch):
    rows = load_raw(spark, sf001).readings().count()
    monkeypatch.setattr(series, "TASK_ROWS", rows // 40)
    numbered = features.load_series(spark, sf001)
    assert exchanges(numbered, "meter", BUCKET)
    assert exchanges(features.period_running_totals(spark, sf001), "meter", CHUNK)
    monkeypatch.setattr(series, "TASK_ROWS", numbered.count() // 40)
    assert exchanges(stages.master_history(numbered), "meter", CHUNK)


def test_a_chunk_stays_in_one_task(spark, sf001, monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", 10)
    numbered = features.load_series(spark, sf001)
    rows = chunk_layout(numbered, SERIES, lookback=3, chunk_rows=50, rows=1000).df
    own = rows.selectExpr("meter", CHUNK, "spark_partition_id() AS task").distinct()
    assert own.count() == own.select("meter", CHUNK).distinct().count() > 20
