import os
from pathlib import Path

import pytest

from gangway import settings
from gangway.session import get_or_create_session
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(setting, value):
        overridden_keys.append(getattr(setting, "key", setting))
        spark.conf.set(overridden_keys[-1], str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def large_table_paths(configure):
    """Force the large-table code paths (salting, slicing, deep indexes) on a few hundred rows."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_BYTES, 0)
    configure(settings.HOT_KEY_ROWS, 20)
    configure(settings.CELL_DONORS, 64)
    configure(settings.CELL_PROBES, 32)
