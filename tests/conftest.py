import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session_tools():
    from campaign_warehouse.session import build_session, checkpoint_root

    return build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    build_session, checkpoint_root = _session_tools()
    session = build_session("local[8]", shuffle_partitions=8, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_root(session, required=False):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cw-checkpoints-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
