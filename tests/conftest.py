import os
import tempfile

import pytest

from macrotide.session import get_spark


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (TEST_DATA_DIR, required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="macrotide-tests-")
    s = get_spark("local[4]", app_name="macrotide-tests", shuffle_partitions=4,
                  extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
