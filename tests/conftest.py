import os
import tempfile

import pytest

from fxforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "fxforge-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": f"{scratch}/shared",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1; must be given by TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture()
def warehouse(spark, scratch):
    """Published tables of one test, in a folder of their own."""
    spark.conf.set("spark.fxforge.warehouse", f"{scratch}/warehouse")
    yield f"{scratch}/warehouse"
    spark.conf.unset("spark.fxforge.warehouse")


def rows_of(df, order=None):
    """Collected rows as tuples, sorted (NULLs first) for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t)) if order is None else out
