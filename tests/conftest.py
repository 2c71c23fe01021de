import os
from pathlib import Path

import pytest

from tallyfit.operators import training
from tallyfit.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with a large UTC offset to expose time-zone-dependent date logic.

    Failed tasks are retried, as they would be on a cluster.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    if not (data_root / "odd").is_dir():
        pytest.skip("the test data has no folder of odd tables")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def fitted_models() -> dict:
    return {}
