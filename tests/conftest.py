import os
from pathlib import Path

import pytest

from tests.tables import make_boundary_value_tables, make_dirty_tables, write_tables
from tillcast.session import build_session
from tillcast.sources.outputs import OutputFolder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Far from UTC, with DST transitions at midnight. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def extreme_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
