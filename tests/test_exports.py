"""Jobs that start from CSV export files, on files made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickwise.plans import exports


def _line(minute, high, low, volume=10):
    hour = f"2025-03-03 {minute // 60:02d}:{minute % 60:02d}"
    return f"{hour}:00,1,{high},{low},1.5,{volume},{hour}:59.999,15,3,5,7.5,1,1,1.5,0.0"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-exports-")


def _history(df):
    return sorted((r.symbol, r.time % 86_400 // 60, r.price) for r in df.collect())


def test_an_empty_folder_gives_an_empty_history(spark, folder):
    assert exports.load_history(spark, folder).count() == 0
