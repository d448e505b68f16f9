"""Memory of Python workers, which live on between tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


_MMAP_THRESHOLD = -3  # the C library's number for this setting


def free_at_once() -> None:
    """Let arrays of a megabyte or more go back to the system when they are freed, not to the worker's own store."""
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)
    if mallopt:
        mallopt(_MMAP_THRESHOLD, 1 << 20)


def give_back() -> None:
    """Return freed memory to the system; a worker would otherwise keep its peak while it waits for tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
