import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tenderlake.session import apply_recommended_conf


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the test helpers (such as fake_search) by module name.
    here = os.path.dirname(os.path.abspath(__file__))
    repo = os.path.dirname(here)
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [here, repo, os.environ.get("PYTHONPATH", "")] if p)
    work = tempfile.mkdtemp(prefix="tenderlake-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tenderlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", work + "/checkpoints")
        .config("spark.driver.memory", "4g")
    )
    session = apply_recommended_conf(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield session
    session.stop()
