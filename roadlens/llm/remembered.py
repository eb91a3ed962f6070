"""What has been worked out for words, remembered in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class Remembered:
    """Values by key in two tables. When the newer one is full it becomes the
    older one, and the old one goes. A key that is used moves to the newer one, so
    frequent keys stay however many rare ones pass by. No value may be None."""

    def __init__(self, work_out: Callable[[list], Iterable[Any]], limit: int = 300_000):
        self.work_out, self.limit = work_out, limit
        self.recent: dict[Any, Any] = {}
        self.older: dict[Any, Any] = {}

    def values(self, keys: list) -> list[Any]:
        """The values of different ``keys``."""
        found = [self.recent.get(key) for key in keys]
        new = [i for i, value in enumerate(found) if value is None]
        if len(self.recent) + len(new) > self.limit:
            self.older, self.recent = self.recent, {key: value for key, value in zip(keys, found) if value is not None}
        for i in new:
            found[i] = self.older.get(keys[i])
        missing = [i for i in new if found[i] is None]
        for i, value in zip(missing, self.work_out([keys[i] for i in missing]), strict=True):
            found[i] = value
        self.recent.update((keys[i], found[i]) for i in new)
        return found
