import os

import pytest

from pulseband.runtime import build_session
from tests.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tests run many short queries, so favour fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        # The local file system already writes a checksum alongside every file.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset of about 100,000 feed actions over 30 days."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    """Path to a dataset of about a million feed actions over 30 days."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Path to a dataset of a few thousand edge-case rows, with extreme detector settings."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"))
