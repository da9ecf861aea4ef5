"""Fault injection helpers that simulate a job crash at a chosen point."""

import itertools
from contextlib import contextmanager
from unittest import mock

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def stopped_at(owner, name, call=1, after=False, raises=SimulatedCrash):
    """Crash before or after the given call to ``owner.name`` and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, name, inject_crash), pytest.raises(raises):
        yield
