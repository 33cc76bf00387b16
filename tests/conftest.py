import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillroll.config import DEFAULT_AS_OF
from tillroll.plans import jobs


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("tillroll-tests")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def small_build(spark, data_dir, tmp_path_factory) -> tuple[str, str]:
    """An output folder with a warehouse of the smallest tables, and the folder of that build."""
    out = str(tmp_path_factory.mktemp("warehouse"))
    return out, jobs.new_warehouse(spark, f"{data_dir}/sf0.001", out, DEFAULT_AS_OF, "month")[0]
