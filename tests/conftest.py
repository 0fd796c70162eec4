import os
import tempfile

import pytest

from relwright.session import STORE_CONF, local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(autouse=True)
def _needs_folder(request):
    """Skip a case whose table folder (for example the odd-rows copy) is not there."""
    folder = getattr(getattr(request, "node", None), "callspec", None)
    name = folder.params.get("folder") if folder else None
    if name and not os.path.isdir(os.path.join(_data_root(), name)):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.conf.set(STORE_CONF, os.path.join(scratch, "store"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
