"""Test tables and comparisons for the corpus operators."""

import os

import pytest


def read(spark, scale, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no test table at {path}")
    return spark.read.parquet(path)


def same_rows(found, expected):
    """Equal as multisets of rows, nulls included."""
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(expected, key=repr)
