"""Hand memory back when a Python worker has finished its task.

Spark keeps Python workers for later tasks.  Arrow and the C library keep freed memory
for themselves, so idle workers would hold several times what they need, next to
the executor's other work.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it


def release() -> None:
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def releases_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, with all freed memory handed back at its end."""

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release()

    return run
