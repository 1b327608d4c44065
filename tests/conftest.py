import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from editwars.session import configure

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = configure(SparkSession.builder.master("local[*]")
                        .config("spark.sql.shuffle.partitions", "8")
                        .config("spark.ui.enabled", "false")
                        .config("spark.editwars.jdbc.url", "jdbc:derby:memory:editwars;create=true")
                        .config("spark.driver.memory", "8g")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR
