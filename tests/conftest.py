import os
import tempfile

import pytest

from coordmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="coordmill-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coordmill-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="coordmill-test-")
