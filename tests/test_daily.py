"""End-to-end tests for the daily job and the CLI, from input files to a validated star schema."""

import pytest

from supplylake import cli
from supplylake.audits import loads
from supplylake.catalog import PRODUCT, PURCHASING, SALES, STOCK
from supplylake.marts.demand import demand_patterns
from supplylake.operators.star import GOLD_TABLES
from supplylake.operators.versions import newest_versions
from supplylake.plans import daily
from supplylake.reports import REPORTS
from supplylake.sources.lake import Lake
from tests import samples
from tests.compare import assert_rows_equal, get_physical_plan
from tests.samples import make_sale, write_csv

SALES_ROWS = [
    make_sale("s1", qty="2"),
    make_sale("s1", qty="2"),
    make_sale("s2", "2", discount_rate="0.25"),
]


def write_inputs_except_sales(input_dir) -> str:
    write_csv(
        input_dir / "PRODUCT.csv",
        PRODUCT,
        [samples.make_product("1"), samples.make_product("2")],
    )
    write_csv(input_dir / "PURCHASING.csv", PURCHASING, [samples.make_purchase("p1")])
    write_csv(
        input_dir / "DAILY_STOCK.csv",
        STOCK,
        [samples.make_stock("1", "2025-01-02", "4")],
    )
    samples.write_responses(
        input_dir,
        ["t1"],
        [samples.make_search_response(1, "t1", "v1")],
        [samples.make_video_response(1, "v1")],
        [samples.make_comment_response(1, "v1", "c1", "c2")],
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Return a CLI runner that expands the LAKE and IN path placeholders.

    LAKE is a lake populated by one daily run. IN is that run's input, which includes a sales return (negative qty).
    """
    base_dir = tmp_path_factory.mktemp("command")
    write_csv(
        base_dir / "in" / "SALES.csv", SALES, [*SALES_ROWS, make_sale("s3", qty="-1")]
    )
    paths = {
        "IN": write_inputs_except_sales(base_dir / "in"),
        "LAKE": str(base_dir / "lake"),
    }

    def run_cli(command_line: str, *extra_args: str) -> int:
        return cli.main(
            [paths.get(arg, arg) for arg in command_line.split()] + list(extra_args),
            spark,
        )

    run_cli.first_status = run_cli(
        "run --lake LAKE --input IN --date 2025-01-06 --run-id first"
    )
    run_cli.lake = Lake(spark, paths["LAKE"])
    return run_cli


def test_report_and_sql_commands_read_from_lake(command, spark, tmp_path):
    assert (
        command(
            "report abc_segmentation --data LAKE --year 2025 --out",
            str(tmp_path / "abc"),
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "abc")).select("product_id", "place"),
        [("1", 1), ("2", 2)],
    )
    query = "SELECT day_of_week, sum(qty) AS qty FROM fact_sales JOIN dim_date ON order_date = date_day GROUP BY 1"
    assert command("sql --data LAKE --out", str(tmp_path / "sql"), query) == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "sql")), [(5, 2)])


def test_catalog_views_work_in_other_sessions_after_gold_is_republished(command, spark):
    assert (
        command("catalog --lake LAKE --database supply"),
        command("gold --lake LAKE"),
    ) == (0, 0)
    assert_rows_equal(
        spark.newSession().sql("SELECT sum(qty) FROM supply.fact_sales"), [(2,)]
    )


def test_undated_file_is_backfilled_and_merged_per_partition_date(
    command, spark, tmp_path
):
    lake_root = str(tmp_path / "lake")
    assert (
        command("backfill sales 2025-01-01 2025-01-03 --input IN --lake", lake_root)
        == 0
    )
    assert command("merge sales --date 2025-01-02 --lake", lake_root) == 0
    assert_rows_equal(
        Lake(spark, lake_root).run_log().select("task_id", "records_processed"),
        [("backfill_sales", 12), ("merge_sales", 4)],
    )


def test_incremental_run_with_custom_checks_publishes_same_gold_as_full_run(
    command, spark, tmp_path
):
    checks_path = tmp_path / "checks.toml"
    checks_path.write_text(
        'rule = [{table = "fact_sales", name = "bulk", column = "qty", broken_if = "qty > 1"}]'
    )
    lake_root = str(tmp_path / "lake")
    assert (
        command(
            "run --input IN --date 2025-01-06 --incremental --lake",
            lake_root,
            "--checks",
            str(checks_path),
        )
        == 1
    )
    lake = Lake(spark, lake_root)
    for table in GOLD_TABLES:
        assert_rows_equal(lake.gold(table), command.lake.gold(table).collect())
    assert_rows_equal(
        lake.check_log.read().filter("failures > 0").select("check_name"),
        [("bulk",), ("negative",)],
    )


def test_lake_report_uses_predicate_pushdown_and_column_pruning(command, spark, capsys):
    demand_patterns(spark, command.lake.root).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(qty,0)" in plan
        and "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    )
    assert "ReadSchema: struct<product_id:string,order_date:date,qty:int>" in plan


def test_filtering_on_payload_fields_parses_each_payload_once(command):
    lake = command.lake
    for df in (
        loads.find_malformed_rows(lake.delivered(SALES), SALES),
        newest_versions(lake.versions(STOCK), STOCK),
    ):
        assert get_physical_plan(df).count("from_json") == 1


@pytest.mark.parametrize(
    "audit", [loads.source_freshness, loads.load_volume_anomalies, loads.delivery_lag]
)
def test_envelope_audit_does_not_read_payload_column(command, spark, audit):
    assert "payload" not in get_physical_plan(audit(spark, command.lake.root))


def test_cli_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_report_thresholds_are_cli_options():
    args = cli.build_parser().parse_args(
        "report safety_stock --data lake --year 2026 --service-factor 2.33".split()
    )
    assert (args.year.number, args.service_factor) == (2026, 2.33)


def test_missing_data_directory_prints_one_line_error(spark, tmp_path, capsys):
    assert (
        cli.main(["report", "safety_stock", "--data", str(tmp_path / "nowhere")], spark)
        == 1
    )
    assert capsys.readouterr().err == f"there is no folder file:{tmp_path}/nowhere\n"
