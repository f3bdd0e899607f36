"""Context managers for configuration overrides that must not change a job's result."""

from contextlib import contextmanager

import pytest

from loadwright.operators import sizes, skew
from loadwright.sources import tables


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def routes_of_large_data(spark):
    """Force the large-data code paths on small inputs by lowering skew and size thresholds and disabling broadcasts."""
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(skew, "HOT_KEY_ROWS", 5)
        patch.setattr(skew, "BLOCK_ROWS", 4)
        patch.setattr(skew, "PROBED_BYTES", 0)
        patch.setattr(sizes, "BYTES_PER_CORE", 0)
        patch.setattr(sizes, "BROADCAST_BYTES", 0)
        patch.setattr(tables, "SALTED_BYTES", 0)
        yield


def non_utc_time_zone(spark):
    return session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"})
