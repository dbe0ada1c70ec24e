"""Fault injection that crashes a batch load or streaming query at publish time."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at_publish(after: bool = False):
    """Crash the enclosed code just before it publishes a version, or just after if ``after``."""
    original_publish = Store.publish

    def crash_on_publish(store, *args):
        if after:
            original_publish(store, *args)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Store, "publish", crash_on_publish):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield
