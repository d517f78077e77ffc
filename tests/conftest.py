import os
import tempfile

import pytest

from portmeter.session import build_session


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the folder holding sf0.001, sf0.01 and sf0.1 must be given
    shared = tempfile.mkdtemp(prefix="portmeter-tests-")
    s = build_session(
        "portmeter-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": shared,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
