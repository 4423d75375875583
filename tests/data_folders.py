"""Where the test tables lie."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    """The folder that holds the test tables of every size, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
