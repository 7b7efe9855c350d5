"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from roomtone.operators.lexicon import Lexicon
from roomtone.session import build_session, local_mode_config
from roomtone.sources import schemas
from roomtone.streaming.job import Schedule
from tests.samples import WORDS, EdgeCaseChatData
from tests.support import make_df, write_tables


@pytest.fixture(scope="session")
def spark():
    test_config = {
        # A half-hour offset with daylight saving exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "2",
        # Tests run many plans on few rows, so the optimising JIT compiler is not worth its cost.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    session = build_session(
        "tests", local_mode_config(cores=4, memory="4g") | test_config
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return EdgeCaseChatData(seed=7).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def words(spark):
    return make_df(spark, WORDS, schemas.MOOD_WORDS)


@pytest.fixture(scope="session")
def lexicon(words):
    return Lexicon(words)


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "checkpoint"))
