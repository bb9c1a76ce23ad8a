import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from lendwise import session  # the package under test


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendwise-tests-")
    s = session.build_session("local[*]", "lendwise-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(spark):
    return session.work_path(spark, "test")
