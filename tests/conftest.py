import contextlib
import os
from pathlib import Path

import pytest

from tablewarden.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # A zone with DST exposes timestamp arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    with contextlib.ExitStack() as stack:

        def override_conf(overrides: dict[str, object]) -> None:
            for key, value in overrides.items():
                previous = spark.conf.get(key, None)
                if previous is None:
                    stack.callback(spark.conf.unset, key)
                else:
                    stack.callback(spark.conf.set, key, previous)
                spark.conf.set(key, str(value))

        yield override_conf


@pytest.fixture
def as_if_huge(settings):
    """Force the large-data code paths by disabling broadcasts and lowering the hot-key threshold."""
    settings(
        {
            BROADCAST_BYTES: 0,
            HOT_KEY_ROWS: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
