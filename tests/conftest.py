import os
import tempfile

import pytest

from marketlens.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="marketlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    if not shared_dir(session, required=False):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-ckpt-"))
    if not session.conf.get("marketlens.lake.dir", None):
        session.conf.set("marketlens.lake.dir", tempfile.mkdtemp(prefix="marketlens-lake-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"
