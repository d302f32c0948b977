"""Shared SparkSession and input table fixtures."""

from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from airshed.session import build_session
from airshed.sources.scratch import CHECKPOINT_DIR_SETTING
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            # Without its native library, Hadoop spawns a process for every file it creates.
            " -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Many tests generate identical code; a larger codegen cache avoids recompiling it.
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("airshed tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    with contextlib.ExitStack() as cleanup:

        def override_conf(overrides: dict[str, object]) -> None:
            for key, value in overrides.items():
                if (previous := spark.conf.get(key, None)) is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous)
                spark.conf.set(key, str(value))

        yield override_conf


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the root folder of the generated tables, with one subfolder per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_folder) -> Path:
    return data_folder / "sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.country())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    tables = dict.fromkeys(made_up.country(), ())
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)
