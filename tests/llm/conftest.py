"""Fixtures for the corpus operators."""

import pytest

from flagfall.operators import hot_keys


@pytest.fixture
def no_broadcasts(no_broadcasts, monkeypatch):
    """Extend the base fixture with a lower hot-key threshold, so small inputs trigger skew handling."""
    monkeypatch.setattr(hot_keys, "LEAST_HOT_ROWS", 4)
