import os
import tempfile

import pytest

from macrotide.session import get_spark


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="macrotide-tests-")
    s = get_spark("local[4]", app_name="macrotide-tests", shuffle_partitions=4,
                  extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tables():
    """Folder of the smallest tables (TEST_DATA_DIR, required)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def more_tables():
    """Folder of tables ten times as large."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def most_tables():
    """Folder of the largest tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
