"""Where the tests find their tables: the folder named by TEST_DATA_DIR, which holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os

import pytest


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not found")
    return path
