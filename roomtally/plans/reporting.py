"""Shared logging of job start, duration and failure."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def job(name: str) -> Iterator[Callable[[], float]]:
    """Log a job's start and end. Exceptions are logged and re-raised.

    Use as a decorator, or as a context manager that yields a function returning elapsed seconds.
    """
    start_time = time.monotonic()

    def elapsed() -> float:
        return time.monotonic() - start_time

    log.info("%s: started", name)
    try:
        yield elapsed
    except Exception as error:
        log.error("%s: failed after %.1f s: %s", name, elapsed(), error)
        raise
    log.info("%s: finished in %.1f s", name, elapsed())
