"""Statistics of the rows before each row, from blocks whose lengths double.

A frame of 168 rows is put together from blocks of 128, 32 and 8 rows, and each block from two
of half its length. So the cost of a row grows with the logarithm of its frame, and nothing is
ever taken out of a sum, which would leave rounding errors of large values behind.
"""

from __future__ import annotations

import numpy as np


def sliding_extremes(values: np.ndarray, windows, pick) -> list[np.ndarray]:
    """The largest (``pick`` is ``np.fmax``) or smallest (``np.fmin``) of up to ``n`` earlier
    values, for each ``n`` in ``windows``. NaN where there are none."""
    def with_earlier(found: np.ndarray, rows: int) -> np.ndarray:
        out = found.copy()
        pick(found[rows:], found[:max(len(found) - rows, 0)], out=out[rows:])
        return out

    out, blocks = [], [np.append(np.nan, values[:-1])[:len(values)]]
    for n in windows:
        level = n.bit_length() - 1
        while len(blocks) <= level:
            blocks.append(with_earlier(blocks[-1], 2 ** (len(blocks) - 1)))
        out.append(with_earlier(blocks[level], n - 2 ** level))
    return out


def sliding_deviations(values: np.ndarray, windows) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sample deviation of up to ``n`` earlier values, for each ``n`` in ``windows``, and where
    there are fewer than two of them."""
    def earlier(block: tuple, rows: int) -> tuple:
        return tuple(np.concatenate([np.zeros(min(rows, len(x))), x[:max(len(x) - rows, 0)]]) for x in block)

    def together(a: tuple, b: tuple) -> tuple:
        """Count, mean and squared distance from the mean of two blocks of rows."""
        count, apart = a[0] + b[0], b[1] - a[1]
        share = b[0] / np.maximum(count, 1)
        return count, a[1] + apart * share, a[2] + b[2] + apart ** 2 * a[0] * share

    nothing = np.zeros(len(values))
    out, blocks = [], [earlier((nothing + 1, values, nothing), 1)]
    for n in windows:
        found, rows = (nothing, nothing, nothing), 0
        for level in range(n.bit_length()):
            if level == len(blocks):
                blocks.append(together(blocks[-1], earlier(blocks[-1], 2 ** (level - 1))))
            if n >> level & 1:
                found, rows = together(found, earlier(blocks[level], rows)), rows + 2 ** level
        out.append((np.sqrt(found[2] / np.maximum(found[0] - 1, 1)), found[0] < 2))
    return out
