import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from finlake.session import build_session

    spark = build_session("local[4]", app_name="finlake-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="finlake-tests-"))
    yield spark
    spark.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder below the session's checkpoint folder for one test's tables."""
    from finlake.session import work_path

    return work_path(spark, "tests")
