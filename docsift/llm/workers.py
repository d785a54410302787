"""What a Python worker keeps between tasks.

Workers outlive their tasks and serve every stage of a job. Models and word tables
are worth keeping while one stage runs, but those of several stages together
would take an executor's memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")


@lru_cache(maxsize=1)
def only(make: Callable[..., Kept], *arguments: Hashable) -> Kept:
    """``make(*arguments)``, made once; asking for another object drops this one."""
    return make(*arguments)


def release() -> None:
    """Drop the object that is kept, and return the memory of earlier batches to the system."""
    only.cache_clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps what was freed between live blocks
        trim(0)
