"""Helpers for small, hand-made inputs."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame(list(rows), "doc_id long, text string")

    return build
