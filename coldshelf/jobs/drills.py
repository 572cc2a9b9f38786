"""Fault injection for recovery testing: fail a job at its milestones and restart it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

from coldshelf.jobs.journal import Listener

Report = TypeVar("Report")


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class FailureInjector:
    """A listener that raises ``InjectedFailure`` when the job reaches the given milestone."""

    def __init__(self, milestone: str):
        self.milestone = milestone
        self.stopped = False

    def __call__(self, milestone: str) -> None:
        if milestone == self.milestone:
            self.stopped = True
            raise InjectedFailure(milestone)


def run_with_injected_failures(
    job: Callable[[Listener | None], Report], milestones: Iterable[str]
) -> Report:
    """Run a job once per milestone, injecting a failure at that milestone, then run it to completion.

    ``job`` should reopen its tables on each call, so that only persisted state carries over.
    """
    for milestone in milestones:
        try:
            return job(FailureInjector(milestone))
        except InjectedFailure:
            continue
    return job(None)
