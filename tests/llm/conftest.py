"""Shared fixtures for the text operator tests."""

from random import Random

import pytest

from viewmill.llm import census


@pytest.fixture(autouse=True)
def several_blocks(monkeypatch):
    """Split even a tiny corpus into multiple blocks to exercise cross-block logic."""
    monkeypatch.setattr(census, "MIN_BLOCK_BYTES", 1)


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("settings")({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def random():
    return Random(7)
