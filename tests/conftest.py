import os
import shutil
import tempfile

import pytest

from revflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("revflow-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="revflow-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
