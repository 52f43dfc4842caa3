import os
from contextlib import ExitStack

import pytest

from pressbox import settings
from pressbox.session import build_session
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a time zone with DST to expose any conversion of timezone-naive timestamps.
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir, seed=int(os.environ.get("AWKWARD_SEED", "7")))
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Override Spark properties for the duration of one test."""
    with ExitStack() as stack:
        yield lambda properties: stack.enter_context(
            settings.overridden(spark, properties)
        )


@pytest.fixture
def tiny_tasks(configure):
    """Lower the group size limit so that small test tables trigger skew handling."""
    configure({settings.MAX_GROUP_ROWS: 5})
