"""Parse consumer source options from a settings table or the command line."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from queuemill.sources.queues import DEFAULT_VIRTUAL_HOST
from queuemill.streaming.capped import DEFAULT_MAX_MESSAGES, BatchCap
from queuemill.streaming.runner import DEFAULT_TIME_LIMIT_MS


class InvalidOptions(ValueError):
    """Raised when consumer settings fail validation."""


@dataclass(frozen=True)
class ConsumerOptions:
    """A consumer's source queue and batch limits."""

    queue: str
    virtual_host: str = DEFAULT_VIRTUAL_HOST
    time_limit_ms: int = DEFAULT_TIME_LIMIT_MS
    max_messages: int = DEFAULT_MAX_MESSAGES
    slices_per_batch: int | None = None
    batch_messages: int | None = None

    @property
    def cap(self) -> BatchCap:
        return BatchCap(self.max_messages, self.slices_per_batch, self.batch_messages)

    @classmethod
    def parse(cls, settings: Mapping[str, str | None]) -> ConsumerOptions:
        """Parse and validate string settings, using defaults for missing or null values.

        Supported keys are ``queue``, ``virtual_host``, ``exchange_name``, ``time_limit`` (in
        milliseconds), ``max_messages`` (per slice), ``slices_per_batch`` and
        ``batch_messages`` (per batch).
        """
        provided = {
            name: value for name, value in settings.items() if value is not None
        }
        if not provided.get("queue"):
            raise InvalidOptions("a queue is required")
        if provided.get("exchange_name"):
            raise InvalidOptions(
                "only the default exchange, whose name is empty, is supported"
            )
        return cls(
            queue=provided["queue"],
            virtual_host=provided.get("virtual_host", DEFAULT_VIRTUAL_HOST),
            time_limit_ms=_parse_limit(provided, "time_limit", DEFAULT_TIME_LIMIT_MS),
            max_messages=_parse_limit(provided, "max_messages", DEFAULT_MAX_MESSAGES),
            slices_per_batch=_parse_limit(provided, "slices_per_batch"),
            batch_messages=_parse_limit(provided, "batch_messages"),
        )


def _parse_limit(
    settings: Mapping[str, str], name: str, default: int | None = None
) -> int | None:
    value = settings.get(name)
    if value is None:
        return default
    if not re.fullmatch("[0-9]{1,9}", value) or int(value) == 0:
        raise InvalidOptions(
            f"{name} must be a positive number of up to nine digits: {value!r}"
        )
    return int(value)
