"""Counters and offsets that persist across runs."""

from __future__ import annotations

import time
from contextlib import suppress

from py4j.protocol import Py4JJavaError

from queuemill.sources.folders import Folder

_MAX_ATTEMPTS = 50


class Marker:
    """A tuple of integers stored as an empty folder's name, so a rename updates it atomically."""

    def __init__(self, folder: Folder, *start: int):
        self._folder = folder
        self._start = start

    def read(self) -> tuple[int, ...]:
        def initialize(path: str) -> None:
            (Folder(self._folder.spark, path) / _marker_name(self._start)).create()

        [current] = self._folder.parent.write_once(
            self._folder.name, initialize
        ).children()
        return tuple(map(int, current.name.split("-")))

    def change(
        self, expected: tuple[int, ...], new: tuple[int, ...]
    ) -> tuple[int, ...]:
        """Compare-and-swap to ``new`` and return it. Raises if the value is not ``expected``."""
        (self._folder / _marker_name(expected)).move_to(
            self._folder / _marker_name(new)
        )
        return new

    def reserve(self, count: int) -> int:
        """Atomically reserve the next ``count`` values of a single counter and return the first."""
        for attempt in range(_MAX_ATTEMPTS):
            # Any of these errors can indicate a conflict with a concurrent writer.
            with suppress(OSError, Py4JJavaError, ValueError):
                return self._take(count)
            time.sleep(attempt / 1000)
        return self._take(count)

    def _take(self, count: int) -> int:
        (current,) = self.read()
        self.change((current,), (current + count,))
        return current


def _marker_name(values: tuple[int, ...]) -> str:
    return "-".join(map(str, values))
