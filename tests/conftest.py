import os
import tempfile

import pytest

from mergeset.session import build_session

# The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", app_name="mergeset-tests", shuffle_partitions=8,
                          extra={"spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mergeset-test-ckpt-"))
    yield spark


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="mergeset-test-")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


# Scales every data test runs on: a clean one and the one with nulls,
# repeated rows and repeated keys.
DATA_SETS = ["sf0.01", "odd"]
