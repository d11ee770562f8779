import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset with near-duplicates and enough labels for a holdout split."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
