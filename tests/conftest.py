import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from skyloom.session import LAKE_CONF, configure

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("skyloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(LAKE_CONF, os.path.join(scratch, "lake"))
    configure(session)
    yield session


@pytest.fixture()
def lake(tmp_path):
    return str(tmp_path / "lake")


def landing_frame(spark, files):
    """A landing table from (file_name, landed_at ISO text, body bytes or str) tuples."""
    from datetime import datetime, timezone

    from skyloom.schemas import LANDING

    rows = []
    for name, landed, body in files:
        when = datetime.fromisoformat(landed).replace(tzinfo=timezone.utc)
        raw = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((name, when, bytearray(raw)))
    return spark.createDataFrame(rows, LANDING)
