import os
import threading

import pytest

from seaquilt.session import CHECKPOINT_SETTING, build_session
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data path. ``TEST_SCALE`` selects the subdirectory of ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable broadcasts and partition coalescing so small inputs are planned like large ones."""
    settings(
        {
            "spark.seaquilt.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stored(spark, monkeypatch, capsys):
    """Capture the columns and formatted plan of every DataFrame that the test checkpoints."""
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    lock = threading.Lock()
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        with lock:
            df.explain("formatted")
            checkpoints.append((df.columns, capsys.readouterr().out))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpoints
