"""Data quality check suites and the quality gate that decides whether a run can continue.

A suite is a tuple of checks. To add your own, declare them in a file for ``load_checks`` or extend a suite::

    (*BUSINESS_CHECKS, RowRule("fact_sales", "steep_discount", "discount_rate", "discount_rate > 0.5", level="warn"))
"""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from supplylake.catalog import SOURCES
from supplylake.frames import map_concurrently, create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.checks import (
    SEVERITY,
    Check,
    Query,
    Relationship,
    RowRule,
    Unique,
    group_checks_by_table,
    evaluate,
    check_id_columns,
    not_null,
    offending_rows,
)
from supplylake.operators.series import union_by_name
from supplylake.operators.star import GOLD_TABLES
from supplylake.session import use_small_splits
from supplylake.sources.lake import Lake, open_tables
from supplylake.sources.run_log import CHECK_RESULT_SCHEMA, Run, utc_now
from supplylake.sources.tables import TableCatalog


@dataclass(frozen=True, kw_only=True)
class BusinessRule(RowRule):
    """Row rule whose failing rows can be reported under ``listed_as``, with ``amount`` measuring the violation."""

    listed_as: str
    amount: str


def _not_negative(table: str, column: str, listed_as: str) -> BusinessRule:
    return BusinessRule(
        table, "negative", column, f"{column} < 0", listed_as=listed_as, amount=column
    )


BUSINESS_RULES = (
    _not_negative("fact_sales", "qty", "negative_qty"),
    _not_negative("fact_sales", "unit_price", "negative_price"),
    _not_negative("fact_daily_stock", "on_hand_qty", "negative_stock"),
    _not_negative("fact_videos", "view_count", "negative_views"),
    BusinessRule(
        "fact_purchasing",
        "over_receipt",
        "qty_received",
        broken_if="qty_received > qty_ordered",
        listed_as="over_receipt",
        amount="bigint(qty_received) - qty_ordered",
    ),
    BusinessRule(
        "fact_purchasing",
        "before_order",
        "receipt_date",
        broken_if="receipt_date < order_date",
        listed_as="receipt_before_order",
        amount="datediff(order_date, receipt_date)",
    ),
)

PRIMARY_KEYS = {
    "dim_product": "product_id",
    "dim_date": "date_day",
    "fact_sales": "sales_id",
    "fact_purchasing": "po_line_id",
    "fact_videos": "video_id",
    "fact_comments": "comment_id",
}

RELATIONSHIPS = (
    Relationship("fact_sales", "relationship", "product_id", parent="dim_product"),
    Relationship("fact_purchasing", "relationship", "product_id", parent="dim_product"),
    Relationship(
        "fact_daily_stock", "relationship", "product_id", parent="dim_product"
    ),
    Relationship("fact_comments", "relationship", "video_id", parent="fact_videos"),
)

BUSINESS_CHECKS = (
    not_null("dim_product", "missing", "product_id"),
    not_null("fact_sales", "missing", "product_id"),
    not_null("fact_purchasing", "missing", "product_id"),
    not_null("fact_daily_stock", "missing", "product_id"),
    not_null("fact_comments", "missing", "comment_text"),
    *(
        Unique(table, "duplicate", key)
        for table, key in PRIMARY_KEYS.items()
        if table != "dim_date"
    ),
    *BUSINESS_RULES,
)

STRUCTURAL_TESTS = (
    *(
        not_null(f"bronze_{source.name}", "not_null", "source_record_id")
        for source in SOURCES
    ),
    *(not_null(table, "not_null", key) for table, key in PRIMARY_KEYS.items()),
    *(
        not_null(relationship.table, "not_null", relationship.column)
        for relationship in RELATIONSHIPS
    ),
    not_null("fact_daily_stock", "not_null", "date_day"),
    *(Unique(table, "unique", key) for table, key in PRIMARY_KEYS.items()),
    *RELATIONSHIPS,
)

CHECK_KINDS = {
    "rule": RowRule,
    "unique": Unique,
    "relationship": Relationship,
    "query": Query,
}

TRADING_SUITE = Path(__file__).parent / "suites" / "trading.toml"


def load_checks(path: str | Path) -> tuple[Check, ...]:
    """Load checks from a TOML file. Each ``CHECK_KINDS`` table, such as ``[[rule]]``, holds the fields of one check."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    unknown_kinds = config.keys() - CHECK_KINDS.keys()
    if unknown_kinds:
        raise ValueError(
            f"{path} declares {', '.join(sorted(unknown_kinds))}; the kinds are {', '.join(CHECK_KINDS)}"
        )
    return tuple(
        CHECK_KINDS[kind](
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in spec.items()
            }
        )
        for kind, specs in config.items()
        for spec in specs
    )


class ChecksFailed(RuntimeError):
    """Raised when the quality gate fails. ``results`` holds the outcome of every check, including those that passed."""

    def __init__(self, report: str, results: DataFrame):
        super().__init__(report)
        self.results = results


def _evaluate_checks(tables: TableCatalog, checks: Sequence[Check]) -> list[Row]:
    """Return one result row per check. Each table is queried separately, as a combined plan is slow to optimise."""
    read_table = cache(tables.table)
    with use_small_splits(tables.spark):
        table_results = map_concurrently(
            tables.spark,
            lambda table_checks: evaluate(table_checks, read_table).collect(),
            group_checks_by_table(checks).values(),
        )
    return sorted(row for rows in table_results for row in rows)


def write_offending_rows(lake: Lake, checks: Sequence[Check]) -> DataFrame:
    """Overwrite the ``offending_rows`` table with each failing row of stored gold as JSON, once per failed check."""
    read_table = cache(lake.table)
    json_columns = aliased_exprs(
        row="to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    failing_dfs = (
        offending_rows(check, read_table).select(
            *check_id_columns(check), *json_columns
        )
        for check in checks
    )
    return lake.replace("quality", "offending_rows", union_by_name(*failing_dfs))


def run_checks(
    lake: Lake,
    run: Run,
    checks: Sequence[Check] = BUSINESS_CHECKS,
    task_id: str = "quality_checks",
    tables: TableCatalog | None = None,
) -> DataFrame:
    """Run a suite on the lake's stored tables, or on ``tables`` if given, and log each outcome and the overall status.

    Returns one row per check. Every row includes the suite's ``gate``: 0 if all checks pass, 1 if any warn.

    Raises:
        ChecksFailed: If any check fails (gate 2). Raised only after all checks have been evaluated.
    """
    with lake.log.attempt(run, task_id) as attempt:
        outcomes = _evaluate_checks(tables or lake, checks)
        checked_at = utc_now()
        lake.check_log.append(
            (run.job_name, run.run_id, task_id, checked_at, *row) for row in outcomes
        )
        max_severity = max(
            (SEVERITY[row.outcome] for row in outcomes), default=SEVERITY["pass"]
        )
        results_df = create_local_dataframe(
            lake.spark,
            ((*row, max_severity) for row in outcomes),
            f"{CHECK_RESULT_SCHEMA}, gate INT",
        )
        if max_severity == SEVERITY["fail"]:
            failed_checks = [row for row in outcomes if row.outcome == "fail"]
            attempt.records_failed = sum(row.failures for row in failed_checks)
            report_lines = [
                f"{row.table_name}.{row.column_name} {row.check_name}: {row.failures}"
                for row in failed_checks
            ]
            raise ChecksFailed(
                "\n".join(
                    [
                        *report_lines,
                        f"{len(failed_checks)} of {len(outcomes)} checks failed",
                    ]
                ),
                results_df,
            )
    return results_df


def _get_check_results(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    checks: Sequence[Check],
    task_id: str,
) -> DataFrame:
    try:
        return run_checks(
            Lake(spark, lake_dir), Run(), checks, task_id, open_tables(spark, data_dir)
        )
    except ChecksFailed as error:
        return error.results


def business_checks(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    checks: Sequence[Check] = BUSINESS_CHECKS,
) -> DataFrame:
    """Check gold for missing, duplicate and invalid values, and report the quality gate status.

    Returns one row per check. ``failures`` counts failing rows, or duplicated values for ``duplicate`` checks.
    ``gate`` is the suite's highest severity: 0 for pass, 1 for warn and 2 for fail, which stops a run.
    """
    return _get_check_results(spark, data_dir, lake_dir, checks, "quality_checks")


def structural_tests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run not-null tests on bronze and gold keys, plus uniqueness and referential integrity tests on gold.

    Returns one row per test. ``failures`` counts null keys, duplicated key values or orphan rows. Nothing is
    rebuilt, so on a lake this tests the data that readers see.
    """
    results_df = _get_check_results(
        spark, data_dir, lake_dir, STRUCTURAL_TESTS, "structural_tests"
    )
    return results_df.withColumnRenamed("check_name", "test_name").drop("gate")


def declared_check_suite(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    suite: str | None = None,
) -> DataFrame:
    """Run the checks from a TOML file on gold and write the failing rows to the ``offending_rows`` table.

    The default ``suite`` is the bundled example for a trading business. Returns one row per check, with its table's
    row count as ``checked_rows``, its ``failures`` and its ``outcome`` given its thresholds. ``gate`` is the suite's
    highest severity: 0 for pass, 1 for warn and 2 for fail, which stops a run.
    """
    lake = Lake(spark, lake_dir)
    tables = open_tables(spark, data_dir)
    checks = load_checks(suite or TRADING_SUITE)
    if tables.root != lake.root:
        map_concurrently(
            spark,
            lambda table: lake.replace("gold", table.name, tables.gold(table)),
            GOLD_TABLES,
        )
    write_offending_rows(lake, checks)
    try:
        results_df = run_checks(lake, Run(), checks, "declared_checks")
    except ChecksFailed as error:
        results_df = error.results
    row_count_dfs = (
        lake.table(name).agg(
            *aliased_exprs(table_name=f"'{name}'", checked_rows="count(*)")
        )
        for name in group_checks_by_table(checks)
    )
    results_with_counts_df = results_df.join(
        union_by_name(*row_count_dfs), "table_name"
    )
    return results_with_counts_df.select(
        "check_name", "table_name", "checked_rows", "failures", "outcome", "gate"
    )
