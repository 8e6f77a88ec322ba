import os
import uuid
from pathlib import Path

import pytest

from claimflow.runtime import build_session
from claimflow.sources.warehouse import Warehouse
from tests.landing import Landing
from tests.odd_book import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample inputs",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    """Write a small edge-case dataset with nulls, duplicates, boundary values and skewed keys."""
    return write_edge_case_dataset(Landing(tmp_path_factory.mktemp("odd_book")))


@pytest.fixture
def landing(tmp_path) -> Landing:
    return Landing(tmp_path / "landing")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = spark.conf.getAll
    overridden_keys = set()

    def apply_settings(settings: dict) -> None:
        overridden_keys.update(settings)
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield apply_settings
    for name in overridden_keys:
        spark.conf.unset(name)
        if name in original_settings:
            spark.conf.set(name, original_settings[name])
