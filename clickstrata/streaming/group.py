"""Lifecycle management for groups of streaming queries."""

import logging
from collections.abc import Callable
from threading import Event
from typing import Self

from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)

_POLL_SECONDS = 1


class StreamGroup:
    """Streaming queries that run together. As a context manager, it stops them on exit."""

    def __init__(self, *start_fns: Callable[[], StreamingQuery]):
        """Call `starters` in order; if one fails, stop the streams before it and raise."""
        self.queries: list[StreamingQuery] = []
        try:
            for start_fn in start_fns:
                self.queries.append(start_fn())
        except BaseException:
            self.stop()
            raise

    def wait(self, until: Event | None = None) -> None:
        """Block until all queries terminate or `until` is set, then stop any still active.

        If a query fails, the others are stopped and its error is raised.
        """
        with self:
            running = self.queries
            while running and not (until and until.is_set()):
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def stop(self) -> None:
        """Stop all active queries. If one fails to stop, log the error and continue."""
        for query in self.queries:
            try:
                if query.isActive:
                    query.stop()
            except Exception:
                _log.exception("could not stop stream %s", query.name)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()
