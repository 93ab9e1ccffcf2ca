import os
import time

import pytest

from weirline.session import create_local_session

# Collected timestamps are in the local time zone, and the tests compare them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    jvm_startup_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    jvm_file_io_options = (
        "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    )
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_startup_options} {jvm_file_io_options}",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
    }
    session = create_local_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
