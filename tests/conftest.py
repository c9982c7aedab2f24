"""Shared fixtures: one local Spark session, test-data folders and a scratch store."""

from __future__ import annotations

import os
import tempfile

import pytest

from paddock.operators.tables import session_conf
from paddock.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(shuffle_partitions=8, **{"spark.checkpoint.dir": scratch + "/checkpoints",
                                               "spark.sql.warehouse.dir": scratch + "/warehouse"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def tiny_tables(spark):
    """For tests that run many plans on a few rows: compiling a plan takes longer than running it."""
    with session_conf(spark, "spark.sql.codegen.wholeStage", "false"), session_conf(spark, "spark.sql.adaptive.enabled", "false"), \
            session_conf(spark, "spark.sql.codegen.factoryMode", "NO_CODEGEN"):
        yield
