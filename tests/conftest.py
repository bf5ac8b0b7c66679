import os
from pathlib import Path

import pytest

from trendloom.operators import joins
from trendloom.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(session_dir / "shared"),
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable broadcasts based on measured input size so small inputs use the same join plans as large ones."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
