"""Shared Spark session and table folders for the tests.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and odd,
the small copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rollcraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rollcraft-test-")
    s = build_session("local[4]", shuffle_partitions=4, **{"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def rows(df, *cols):
    """Sorted list of tuples of `cols` (all columns when none given)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
