"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def stopped_at(
    owner, method: str, when: Callable[..., bool] | None = None, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) the ``owner.method`` call matching ``when``; the block must raise it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when and not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def match_table(table_name: str) -> Callable[..., bool]:
    return lambda table, *args, **kwargs: table.path.endswith(table_name)
