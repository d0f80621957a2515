"""Fault injection for simulating a job crash at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stop_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Patch ``method`` to raise after completing ``calls`` times, and assert the block fails."""
    original = getattr(owner, method)
    counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
