import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
# Python workers inherit the environment of the JVM; let them import the package.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


def data_dir(scale: str) -> str:
    """A scale folder (``sf0.001``, ``odd`` ...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from linework.session import build_session

    session = build_session(app="linework-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linework-ck-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="linework-test-", dir="/tmp")


@pytest.fixture
def lines_df(spark):
    """Build a landing-style table (``line_id, file_name, line_no, line``) from text lines."""

    def make(lines, file_name="in/part-0.txt"):
        rows = [(i + 1, file_name, i + 1, text) for i, text in enumerate(lines)]
        return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")

    return make
