"""Shared pytest fixtures for the Spark session, datasets and site."""

import os

import pytest

from sproutline.session import build_session
from sproutline.site import Site
from tests.factory import make_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared_dir = tmp_path_factory.mktemp("shared")
    session = build_session(
        "sproutline-tests",
        {
            # Retry a failed task once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.hadoop.fs.viewfs.mounttable.test.link./shared": shared_dir.as_uri(),
            # A half-hour offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def datasets(spark, data_root, tmp_path_factory):
    """Return dataset paths by name: two sample sizes, generated edge cases and an empty dataset."""
    return {
        "sample": f"{data_root}/sf0.01",
        "large": f"{data_root}/sf0.1",
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, str(tmp_path / "site"))
