"""Reduce the memory footprint of Python workers between memory-intensive steps."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the operating system.

    Spark reuses Python workers, and their allocators retain memory freed by earlier steps. That
    would count against executor memory in all later stages, even those that run no Python.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
