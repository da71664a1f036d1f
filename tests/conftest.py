"""Shared fixtures for the Spark session, input data and temporary storage."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_export
from tests.support import write_export
from viewmill import Lake, build_session
from viewmill.sources import tables
from viewmill.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("viewmill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def selected(request):
    """Return a function that gets a parameter's distinct values across the module's selected tests."""

    def get_param_values(param_name):
        cases = (
            item
            for item in request.session.items
            if item.path == request.path and hasattr(item, "callspec")
        )
        return dict.fromkeys(
            case.callspec.params[param_name]
            for case in cases
            if param_name in case.callspec.params
        )

    return get_param_values


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def exports():
    """Return the directory containing the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, exports, tmp_path_factory):
    """Return the path to a realistic, edge-case or empty export, depending on the fixture parameter."""
    if request.param == "sample":
        return str(exports / "sf0.01")
    path = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_export(path, seed=1)
        if request.param == "awkward"
        else write_export(path)
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def watch_day_shuffles(monkeypatch):
    """Return a function that starts recording how many rows each write shuffles by day.

    Also lowers the small-file threshold so that a daily partition of a few hundred rows counts as large.
    """
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 5000)
    row_counts, original_by_day = [], tables._by_day

    def by_day_spy(df):
        row_counts.append(df.count())
        return original_by_day(df)

    def start_recording():
        monkeypatch.setattr(tables, "_by_day", by_day_spy)
        return row_counts

    return start_recording


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
