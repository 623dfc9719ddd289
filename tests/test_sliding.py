"""Sliding statistics against a plain computation of every frame."""

import numpy as np
import pytest

from gridcast.operators.sliding import sliding_deviations, sliding_extremes


@pytest.mark.parametrize("rows", [0, 1, 2, 7, 300])
def test_frames_match_a_plain_computation(rows):
    # Made-up readings with one huge value, after which small differences must still show.
    values = np.random.default_rng(2).random(rows)
    values[rows // 3:rows // 3 + 1] = 1e12
    windows = [168, 3, 24, 1]
    frames = [[values[max(0, i - n):i] for i in range(rows)] for n in windows]
    for pick, plain in ((np.fmax, np.max), (np.fmin, np.min)):
        for own, found in zip(frames, sliding_extremes(values, windows, pick), strict=True):
            assert np.array_equal(found, [plain(f) if len(f) else np.nan for f in own], equal_nan=True)
    for own, (found, few) in zip(frames, sliding_deviations(values, windows), strict=True):
        assert few.tolist() == [len(f) < 2 for f in own]
        assert np.allclose(found[~few], [np.std(f, ddof=1) for f in own if len(f) > 1], rtol=1e-9, atol=0)


def test_equal_values_have_no_deviation():
    assert not sliding_deviations(np.full(500, 0.1), [24, 168])[0][0].any()
