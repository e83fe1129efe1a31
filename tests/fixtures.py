"""Fixtures for the shared Spark session and the sample datasets under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from millrace.plans.fraud.transactions import EXPORT_FEATURES, FEATURES
from millrace.session import build_session, session_options
from tests import samples
from tests.support import write_csv_file, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Uses a non-UTC zone with DST to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("millrace-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_success_files(spark):
    """Simulate a cluster where Spark does not write ``_SUCCESS`` markers."""
    with session_options(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        yield


def _write_sample_data(name: str) -> str:
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not sample_dir.exists():
        pytest.skip("there is no sample with extra nulls and repeats")
    return str(sample_dir)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the medium sample dataset, which is large enough for training."""
    return _write_sample_data("sf0.01")


@pytest.fixture(scope="session")
def largest_dir() -> str:
    """Path to the largest sample dataset, where models are expected to perform best."""
    return _write_sample_data("sf0.1")


@pytest.fixture(scope="session")
def handmade_dir(spark, tmp_path_factory) -> str:
    """Data directory containing the handcrafted edge-case rows from ``samples``."""
    return write_data_dir(tmp_path_factory.mktemp("handmade"), samples.all_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Data directory containing empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["handmade", "sf0.01", "odd"])
def any_data_dir(request, handmade_dir) -> str:
    """The handmade rows, the medium sample, and its copy with extra nulls and repeats."""
    return (
        handmade_dir
        if request.param == "handmade"
        else _write_sample_data(request.param)
    )


@pytest.fixture(scope="session")
def card_export(tmp_path_factory) -> str:
    """CSV file of the handcrafted transactions, with the label first and an unused extra column."""
    rows = [
        [
            row["fraud_class"],
            "a, note",
            row["txn_id"],
            *(row[name] for name in FEATURES),
        ]
        for row in samples.transactions()
    ]
    header = ["Class", "Memo", "TxnId", *EXPORT_FEATURES]
    return write_csv_file(
        tmp_path_factory.mktemp("cards") / "export.csv", [header, *rows]
    )


@pytest.fixture(scope="session")
def counter_file(tmp_path_factory) -> str:
    """Headerless CSV file of the handcrafted traffic readings."""
    path = tmp_path_factory.mktemp("counters") / "readings.csv"
    return write_csv_file(path, samples.reading_fields())
