import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "6g"})
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")
