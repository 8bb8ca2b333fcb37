"""Fault injection helpers."""

from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_at(target, method_name, after=False):
    """Patch a method to raise ``SimulatedCrash`` just before its first call, or just after it if ``after`` is set."""
    original = getattr(target, method_name)

    def raise_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, method_name, raise_crash)


@contextmanager
def session_setting(spark, key, value):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
