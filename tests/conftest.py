import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from sparkworks.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="sparkworks-test-")
    session = build_session("local[*]", "sparkworks-tests", 8,
                            extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
