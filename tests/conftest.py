"""Fixtures for the shared Spark session and per-test size limit overrides."""

from __future__ import annotations

import pytest

from wickline.runtime import BROADCAST_BYTES, SERIES_ROWS
from wickline.session import get_or_create_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # On small test data, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def limit(spark):
    """Yield a function that overrides size limits for the duration of a test."""
    overridden_keys = set()

    def set_limit(size_limit, value):
        overridden_keys.add(size_limit.setting)
        spark.conf.set(size_limit.setting, str(value))

    yield set_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["whole", "split", "salted"])
def layout(request, limit):
    """Run a test three ways: series unsplit, series over 40 rows split, and split with broadcasting disabled."""
    if request.param != "whole":
        limit(SERIES_ROWS, 40)
    if request.param == "salted":
        limit(BROADCAST_BYTES, -1)
    return request.param
