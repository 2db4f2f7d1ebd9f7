import os
from pathlib import Path

import pytest

from tagshelf import use_rules
from tagshelf.session import build_session
from tests.support import SAMPLE_RULES, session_settings, write_inputs, write_dirty_copy


@pytest.fixture(scope="session", autouse=True)
def standing_rules():
    use_rules(SAMPLE_RULES)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_data(sample_data, tmp_path_factory):
    return write_dirty_copy(sample_data / "sf0.01", tmp_path_factory.mktemp("messy"))


@pytest.fixture
def make_inputs(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new input directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_inputs(
        tmp_path_factory.mktemp("inputs"), **rows_by_table
    )


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: once with automatic broadcast joins enabled and once with them disabled."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.param
