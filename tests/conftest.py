"""Shared fixtures: the Spark session, a temporary warehouse and the edge-case extract."""

import pytest
from pyspark.sql import SparkSession

from tellerlake.sources.warehouse import Warehouse
from tests.building import create_test_session
from tests.odd_extract import write_edge_case_extract


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_test_session()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))
