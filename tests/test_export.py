"""Tests for exporting gold tables to a warehouse, simulated with local Parquet directories."""

import pytest
from supplylake.plans.export import Warehouse, export_gold, gold_warehouse_load
from supplylake.sources.run_log import Run
from tests.compare import assert_rows_equal
from tests.samples import make_sale


def test_export_fails_when_target_differs_from_source(extracts, lake, tmp_path):
    # Simulate data loss: only the first 1,000 rows of each table can be read back.
    options = {
        "path": f"{tmp_path}/stage/{{table}}",
        "maxRecordsPerFile": "1000",
        "pathGlobFilter": "*-c000.*",
    }
    lossy_warehouse = Warehouse("parquet", options)
    with pytest.raises(RuntimeError, match="dim_date differs"):
        export_gold(lake, lossy_warehouse, Run(), extracts(sales_feed=[make_sale("s")]))
    assert_rows_equal(lake.run_log().select("status"), [("failed",)])


def test_warehouse_rejects_shared_table_destination():
    with pytest.raises(ValueError, match="overwrite each other"):
        Warehouse("parquet", {"path": "stage"})
