"""Shared fixtures: the Spark session and the data directories containing the standard tables."""

import os

import pytest
from hypothesis import HealthCheck, settings

from leadlens.session import build_session
from leadlens.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_parquet_file

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory where all tables except `csv_files`, `form_fields` and `model_runs` are empty."""
    data_dir = write_edge_case_tables(str(tmp_path_factory.mktemp("empty")))
    for name in SCHEMAS.keys() - {"csv_files", "form_fields", "model_runs"}:
        write_parquet_file(table_path(data_dir, name), SCHEMAS[name], [])
    return data_dir


@pytest.fixture
def settings_override(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def override(conf):
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)
