"""What a Python worker of Spark keeps in memory between its tasks.

Workers outlive a task and serve the next jobs too. Only one object is kept, so that the
tables of one job don't add to those of the next.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for an equal ``key``, unless another key came in between."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free what is kept, for a job that has no use for it."""
    _kept.clear()
