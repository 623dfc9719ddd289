"""Groups of made-up meters with planted shapes of day."""

import numpy as np
import pandas as pd

from gridcast.operators.shapes import day_shapes, group_shapes


def readings(days):
    rows = [(meter, pd.Timestamp(2021, 1, 1 + d, h), float(v)) for meter, own in days.items() for d, day in enumerate(own) for h, v in enumerate(day)]
    return pd.DataFrame(rows, columns=["meter", "x_timestamp", "t_kwh"])


def groups(spark, days):
    table = spark.createDataFrame(readings(days), "meter string, x_timestamp timestamp_ntz, t_kwh double")
    meters, means = group_shapes(day_shapes(table))
    return {r.meter: r for r in meters.collect()}, {r.shape_group: r for r in means.collect()}


def test_planted_shapes_are_found(spark):
    rng = np.random.default_rng(4)
    peaks = {f"{peak}-{i}": [(1 + 9 * (np.arange(24) // 6 == peak)) * 10.0 ** i * rng.uniform(0.9, 1.1, 24) for _ in range(4)]
             for peak in range(4) for i in range(5)}
    short, idle = [np.ones(23)], [np.zeros(24)]
    found, means = groups(spark, peaks | {"short": short, "idle": idle})
    assert found["short"].shape_group is found["idle"].distance is None and found["short"].readings == 23
    assert len({found[f"{peak}-0"].shape_group for peak in range(4)}) == 4 and {m.meters for m in means.values()} == {5}
    for name, own in peaks.items():
        shape = np.median(own, axis=0)
        shape /= shape.sum()
        away = {g: np.linalg.norm(shape - np.array(m.mean_shape)) for g, m in means.items()}
        assert found[name].shape_group == min(away, key=away.get) == found[name[0] + "-0"].shape_group
        assert abs(found[name].distance - min(away.values())) < 1e-9


def test_few_shapes_are_groups_of_their_own(spark):
    rise = np.arange(24.0)
    found, means = groups(spark, {"a": [rise], "b": [rise], "c": [rise[::-1]]})
    assert found["a"].shape_group == found["b"].shape_group != found["c"].shape_group and len(means) == 2
    assert {r.distance for r in found.values()} == {0.0}
    assert groups(spark, {}) == ({}, {})
