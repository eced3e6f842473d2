"""Tests for loading single-version records into silver without a shuffle. All IDs and values are synthetic."""

import pyarrow.parquet as pq
import pytest

from supplylake.catalog import SOURCES
from supplylake.functions.cells import DATE, TEXT
from tests.samples import make_stock


@pytest.mark.parametrize(
    "source", [source for source in SOURCES if len(source.key) > 1]
)
def test_composite_keys_use_only_types_supported_by_envelope(source):
    assert all(
        source.field(name).type is (DATE if name == source.time_field else TEXT)
        for name in source.id_fields
    )
