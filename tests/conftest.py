"""Shared fixtures: one local Spark session per test run, writing to a scratch folder."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="daybatch-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("daybatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    from support import sf_dir

    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from support import data_root

    return os.path.join(data_root(), "odd")
