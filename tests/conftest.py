from __future__ import annotations

import os
from pathlib import Path

import pytest

from tagtrail.operators.ordered import MIN_CHUNK_ROWS_SETTING
from tagtrail.session import build_session
from tagtrail.sources import scratch
from tagtrail.streaming.runner import StreamRun
from tests.support.awkward import generate_edge_case_logs
from tests.support.logs import InputDataset


@pytest.fixture(scope="session")
def spark_session():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Tests run many tiny jobs, too short to amortize the cost of the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tagtrail-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark(spark_session):
    with scratch.scope():
        yield spark_session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_chunks(configure):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    configure({MIN_CHUNK_ROWS_SETTING: 3})


def load_sample_tables(name: str) -> InputDataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return InputDataset(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> InputDataset:
    return load_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def shop() -> InputDataset:
    return load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> InputDataset:
    return InputDataset.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_logs(seed=1)
    )


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(checkpoints=str(tmp_path / "checkpoints"))
