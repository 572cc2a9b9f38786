"""In-process file locks that serialize threads only when they would replace the same files.

Commits are safe without these locks. They only avoid wasted writes and retries caused by commit conflicts.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

_CLAIMED: set[tuple[str, str]] = set()
_RELEASED = threading.Condition()


@contextmanager
def claimed(table: str, wanted: Callable[[], Iterable[str]]) -> Iterator[set[str]]:
    """Lock a table's ``wanted`` files once no other thread holds any of them. ``wanted`` is called again after each wait."""
    with _RELEASED:
        while not _CLAIMED.isdisjoint(
            lock_keys := {(table, file) for file in wanted()}
        ):
            _RELEASED.wait()
        _CLAIMED.update(lock_keys)
    try:
        yield {file for _, file in lock_keys}
    finally:
        with _RELEASED:
            _CLAIMED.difference_update(lock_keys)
            _RELEASED.notify_all()
