import os
import tempfile

import pytest

from tabprep.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabprep-test-")
    session = build_session("local[4]", app_name="tabprep-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g",
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def con(data_dir):
    from tests.helpers import duck
    return duck(data_dir)


@pytest.fixture(scope="session")
def odd_con(odd_dir):
    from tests.helpers import duck
    return duck(odd_dir)
