"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from chartledger.session import build_session
from chartledger.sources.inputs import read_raw_entries
from tests.builders import write_data_folder
from tests.messy_data import make_messy_tables

pytest.register_assert_rewrite("tests.compare", "tests.expectations")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        # The many tiny test jobs run faster without the optimising JIT compiler and detailed plan descriptions.
        "spark.driver.extraJavaOptions": "-Xms3g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        # Without Hadoop's native library each local file spawns a subprocess, so skip checksums and _SUCCESS markers.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A zone with its own DST transitions exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    samples_root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name a folder of samples"
    )
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy_raw(spark, messy_dir) -> DataFrame:
    return read_raw_entries(spark, messy_dir)
