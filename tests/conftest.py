import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from textloom.session import build_session
    scratch = tempfile.mkdtemp(prefix="textloom-test-")
    session = build_session("local[4]", app_name="textloom-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "wh")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request):
    """The small tables, and ones with nulls, repeated rows and repeated keys."""
    return os.path.join(DATA_DIR, request.param)
