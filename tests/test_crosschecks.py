"""Compare each report that has an exact result with its DuckDB query on generated, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from supplylake.crosscheck import build_crosscheck_sql
from supplylake.reports import REPORTS
from tests.compare import assert_matches_sql, get_physical_plan

EXACT_REPORTS = [report for report in REPORTS if build_crosscheck_sql(report)]


def crosscheck(spark, report, data_dir: str) -> None:
    result_df = report(spark, data_dir)
    assert_matches_sql(result_df, build_crosscheck_sql(report), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def verdicts(request, spark, data_root, odd_dir, empty_dir):
    """Yield a cross-check future per selected report. Query planning dominates the runtime, so they run concurrently."""
    data_dir = {
        "generated": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }[request.param]
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "verdicts" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = [
            params["report"]
            for params in selected_params
            if params["verdicts"] == request.param
        ]
        yield {
            report: pool.submit(crosscheck, spark, report, data_dir)
            for report in reports
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", EXACT_REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(verdicts, report):
    verdicts[report].result()
