import os
from pathlib import Path

import pytest

from linkrank.plans.workspace import Workspace
from linkrank.session import start_session

# The tests run thousands of tiny jobs, so task startup overhead dominates.
SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "4",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.retainedExecutions": "10",
    # A large UTC offset exposes day or week boundaries mistakenly computed in local time.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = str(tmp_path_factory.mktemp("checkpoints"))
    session = start_session(
        "tests", {**SETTINGS, "spark.checkpoint.dir": checkpoint_dir}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def writes(monkeypatch):
    """Record each materialized intermediate table. An algorithm that iterates once per hop writes hundreds."""
    tables = []
    for method_name in ("save", "checkpoint"):

        def record_write(*args, _original=getattr(Workspace, method_name), **metrics):
            tables.append(table := _original(*args, **metrics))
            return table

        monkeypatch.setattr(Workspace, method_name, record_write)
    return tables
