"""The one large model that a Python worker holds between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Model = TypeVar("Model")

_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], Model]) -> Model:
    """The model of this key, made anew unless the last call in this process had the same key.

    Workers serve the tasks of many stages.  Letting go of the last stage's model
    keeps a worker as small as its largest model, and not their sum.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
