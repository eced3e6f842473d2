"""Declarative data-quality checks and their evaluation."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cache
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs
from supplylake.operators.joins import lookup
from supplylake.operators.series import union_by_name
from supplylake.operators.star import GOLD_TABLES_BY_NAME

SEVERITY = {"pass": 0, "warn": 1, "fail": 2}


@dataclass(frozen=True)
class Check:
    """A data-quality assertion on a column of a named table.

    The outcome is ``level`` if the failure count exceeds ``fail_over``, otherwise a warning if it exceeds
    ``warn_over``. A threshold is either an absolute count or a percentage of the table's rows, such as ``"0.5%"``.
    """

    table: str
    name: str
    column: str
    level: str = field(default="fail", kw_only=True)
    warn_over: int | str = field(default=0, kw_only=True)
    fail_over: int | str = field(default=0, kw_only=True)

    def __post_init__(self):
        if self.level not in ("warn", "fail"):
            raise ValueError(
                f"the level of a check is warn or fail, not {self.level!r}"
            )
        for threshold in (self.warn_over, self.fail_over):
            if not re.fullmatch(r"[0-9]+|[0-9]+(\.[0-9]+)?%", str(threshold)):
                raise ValueError(
                    f"a limit is a number of rows or a percentage, not {threshold!r}"
                )


@dataclass(frozen=True)
class RowRule(Check):
    """Row-level check that counts the rows where the SQL predicate ``broken_if`` is true. A null result passes."""

    broken_if: str


@dataclass(frozen=True)
class Unique(Check):
    """Uniqueness check that counts duplicated non-null values, optionally grouped by the ``within`` columns."""

    within: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check that counts the rows whose non-null foreign key is missing from ``parent``.

    ``parent_column`` defaults to the same name as ``column``.
    """

    parent: str
    parent_column: str | None = None

    def parents(self, get_table: Callable[[str], DataFrame]) -> DataFrame:
        return get_table(self.parent).selectExpr(
            f"{self.parent_column or self.column} AS {self.column}"
        )


@dataclass(frozen=True)
class Query(Check):
    """Custom check that counts the rows returned by ``failing_rows``, an arbitrary SQL query over the gold tables."""

    failing_rows: str

    def run(self, get_table: Callable[[str], DataFrame]) -> DataFrame:
        table_names = sorted(
            {
                self.table,
                *(
                    GOLD_TABLES_BY_NAME.keys()
                    & re.findall(r"\w+", self.failing_rows.lower())
                ),
            }
        )
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in table_names
        )
        escaped_sql = self.failing_rows.replace("{", "{{").replace("}", "}}")
        tables = {name: get_table(name) for name in table_names}
        return tables[self.table].sparkSession.sql(
            f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)", **tables
        )


AnyCheck = TypeVar("AnyCheck", bound=Check)


def not_null(table: str, name: str, column: str, level: str = "fail") -> RowRule:
    """Build a rule that requires a column to be non-null."""
    return RowRule(table, name, column, f"{column} IS NULL", level=level)


def group_checks_by_table(checks: Iterable[AnyCheck]) -> dict[str, list[AnyCheck]]:
    """Group checks by table name."""
    checks_by_table = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)
    return dict(checks_by_table)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Keys that contain a null are ignored."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return (
        df.groupBy(*key)
        .agg(*aliased_exprs(copies=f"count_if({key_not_null})"))
        .filter("copies > 1")
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` missing from the parent, with their child row count as ``orphans``.

    The child is aggregated by key before the anti join, so a hot key contributes only one row.
    """
    key_counts = (
        child.groupBy(column)
        .agg(*aliased_exprs(orphans=f"count({column})"))
        .filter("orphans > 0")
    )
    return key_counts.join(parent.select(column), column, "left_anti")


def offending_rows(check: Check, get_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the rows that fail a check. For ``Unique``, this is every row with a duplicated value."""
    df = get_table(check.table)
    if isinstance(check, RowRule):
        return df.filter(check.broken_if)
    if isinstance(check, Query):
        return check.run(get_table)
    if isinstance(check, Unique):
        failing_keys = find_duplicate_keys(df, [*check.within, check.column])
    else:
        failing_keys = find_orphan_keys(df, check.parents(get_table), check.column)
    *key, count_col = failing_keys.columns
    joined_df = lookup(
        df,
        failing_keys.withColumnRenamed(count_col, "_offends"),
        key,
        spread_by=", ".join(df.columns),
    )
    return joined_df.filter("_offends IS NOT NULL").select(*df.columns)


def evaluate(
    checks: Sequence[Check], get_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``outcome``. All row rules on a table share one scan."""
    get_row_count = cache(lambda name: get_table(name).count())
    row_rules, aggregations = [], []
    for check in checks:
        if isinstance(check, RowRule):
            row_rules.append(check)
        elif isinstance(check, Unique):
            aggregations.append(
                (
                    find_duplicate_keys(
                        get_table(check.table), [*check.within, check.column]
                    ),
                    {check: "count(*)"},
                )
            )
        elif isinstance(check, Relationship):
            orphan_keys = find_orphan_keys(
                get_table(check.table), check.parents(get_table), check.column
            )
            aggregations.append((orphan_keys, {check: "coalesce(sum(orphans), 0)"}))
        elif isinstance(check, Query):
            aggregations.append((check.run(get_table), {check: "count(*)"}))
        else:
            raise TypeError(f"unknown kind of check: {check}")
    for name, table_rules in group_checks_by_table(row_rules).items():
        # Filter first so that predicate pushdown can use Parquet statistics to skip data with no failing rows.
        failing_df = get_table(name).filter(
            " OR ".join(f"boolean({rule.broken_if})" for rule in table_rules)
        )
        aggregations.append(
            (failing_df, {rule: f"count_if({rule.broken_if})" for rule in table_rules})
        )
    return union_by_name(
        *(
            _aggregate_check_results(df, count_exprs, get_row_count)
            for df, count_exprs in aggregations
        )
    )


def check_id_columns(check: Check) -> list[Column]:
    """Return the literal columns that identify a check in results and logs."""
    identifiers = {
        "table_name": check.table,
        "check_name": check.name,
        "column_name": check.column,
    }
    return [F.lit(value).alias(column) for column, value in identifiers.items()]


def _aggregate_check_results(
    df: DataFrame, count_exprs: dict[Check, str], get_row_count: Callable[[str], int]
) -> DataFrame:
    """Evaluate each check's failure count expression in a single aggregation and return one row per check."""

    def build_result_struct(check: Check, count_expr: str) -> Column:
        warn_threshold, fail_threshold = (
            (
                int(Decimal(threshold[:-1]) * get_row_count(check.table) / 100)
                if str(threshold).endswith("%")
                else threshold
            )
            for threshold in (check.warn_over, check.fail_over)
        )
        outcome = f"CASE WHEN {count_expr} > {fail_threshold} THEN '{check.level}' WHEN {count_expr} > {warn_threshold} THEN 'warn' ELSE 'pass' END"
        return F.struct(
            *check_id_columns(check),
            *aliased_exprs(failures=count_expr, outcome=outcome),
        )

    results = F.array(
        *(
            build_result_struct(check, count_expr)
            for check, count_expr in count_exprs.items()
        )
    )
    return df.agg(results.alias("results")).selectExpr("inline(results)")
