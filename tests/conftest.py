import os
import tempfile

import pytest

from cvelens.session import build_session

VULN_TABLES = ("scan_manifest", "scan_reports", "scan_results", "vulnerabilities", "ml_predictions",
               "security_alerts", "model_metrics", "scan_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cvelens-tests-")
    session = build_session(master="local[4]", app_name="cvelens-tests", shuffle_partitions=4,
                            extra_conf={"spark.default.parallelism": "4",
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "wh")})
    # Tests own their session, so they name the shared folder when none is set.
    configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    session.sparkContext.setCheckpointDir(configured or os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="cvelens-run-")
