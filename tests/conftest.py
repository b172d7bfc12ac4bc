import os
import tempfile

import pytest

from shoplake.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8,
                         extra={"spark.driver.memory": "8g", "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
                                "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="shoplake-warehouse-")})
