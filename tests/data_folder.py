"""Where the stored tables for the tests are."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
