"""Test that the size estimate used for broadcasting a lookup table accounts for large values."""

from __future__ import annotations

import pytest

from reelcast.operators.joins import estimate_size_bytes


@pytest.mark.parametrize(
    "value",
    ["repeat('x', 1000)", "binary(repeat('x', 1000))", "array(repeat('x', 1000))"],
)
def test_size_estimate_includes_variable_length_values(spark, value):
    assert (
        10_000
        <= estimate_size_bytes(spark.range(10).selectExpr("id", f"{value} as value"))
        < 11_000
    )
