"""Fault injection that simulates a machine failure at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count

import pytest

from farelake.sources.locations import Location


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_after(moves: int):
    """Allow the first ``moves`` file moves, then raise ``SimulatedCrash`` on every subsequent move."""
    original_move = Location.move
    move_counter = count()

    def failing_move(location, source, target):
        if next(move_counter) >= moves:
            raise SimulatedCrash
        original_move(location, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move", failing_move)
        yield
