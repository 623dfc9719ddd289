"""Working through Arrow batches of text in pieces of bounded size."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a Python worker holds at a time; a longer text stands alone.
BLOCK_BYTES = 2 << 20


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices the batches so that each slice holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def worker_memo(name: str, make: Callable[[], object]) -> object:
    """A value kept for as long as the Python worker process lives.

    Functions of this library are shipped to executors by value, so its module
    globals start afresh in each task. Vocabularies and word caches are kept in a
    module object of their own instead, and later tasks of the worker find them."""
    memo = sys.modules.setdefault("_gridcast_worker_memo", types.ModuleType("_gridcast_worker_memo"))
    if not hasattr(memo, name):
        setattr(memo, name, make())
    return getattr(memo, name)


def free_memory() -> None:
    """Hands memory that a task no longer uses back to the system.

    Python workers outlive their tasks, and would keep it for themselves."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


class WordIndex(dict):
    """Numbers words in the order of their first appearance and lists the new ones."""

    def __init__(self, known=()):
        super().__init__(known)
        self.new: list = []

    def __missing__(self, word) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number
