import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with 10,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
