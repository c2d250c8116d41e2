"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import builders
from tillwatch.columns import CLASSIFIERS, DETECTORS
from tillwatch.plans.preparation import PreparedHistory
from tillwatch.runtime import build_session
from tillwatch.sources.bundle_tables import read_bundle_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    history = builders.make_history(240)
    tables = {
        "card_txns": history,
        "upload_txns": builders.make_uploads(),
        "csv_files": builders.make_csv_files(),
        "score_requests": builders.make_requests(),
        "classifier_log": builders.make_model_log(
            "classifier_log", CLASSIFIERS, history
        ),
        "detector_log": builders.make_model_log("detector_log", DETECTORS, history),
    }
    return builders.write_data_dir(
        tmp_path_factory.mktemp("awkward"), tables, small_dir
    )


@pytest.fixture(scope="session")
def stored_bundle(spark, small_dir):
    return read_bundle_tables(spark, small_dir)


@pytest.fixture(scope="session")
def history(spark):
    return spark.createDataFrame(builders.make_history(1200))


@pytest.fixture(scope="session")
def prepared(history):
    return PreparedHistory.of(history)


@pytest.fixture(scope="session")
def training(prepared):
    return prepared.training_set()


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
