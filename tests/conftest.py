from __future__ import annotations

import os
from pathlib import Path

import pytest

from meterlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("meterlens-tests", cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return str(data_root / "sf0.01")
