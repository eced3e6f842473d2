"""Reports of the gold rows that fail data quality checks, so they can be corrected at the source."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs
from supplylake.operators.checks import (
    Relationship,
    group_checks_by_table,
    find_orphan_keys,
)
from supplylake.operators.joins import salted_join
from supplylake.operators.series import union_by_name
from supplylake.operators.star import GOLD_TABLES_BY_NAME
from supplylake.plans.quality import BUSINESS_RULES, RELATIONSHIPS, BusinessRule
from supplylake.sources.lake import open_tables


def _get_identifier_columns(table_name: str) -> tuple[str, str]:
    """Return the ``row_id`` and ``row_date`` expressions that identify a gold row."""
    gold_table = GOLD_TABLES_BY_NAME[table_name]
    return f"{gold_table.source.key[0]} AS row_id", f"{gold_table.day} AS row_date"


def find_rule_violations(df: DataFrame, rules: Sequence[BusinessRule]) -> DataFrame:
    """Return one row per rule and violating row, using a single filtered scan of the table the rules apply to."""
    rule_results = (
        F.struct(
            F.lit(rule.listed_as).alias("rule_name"),
            *aliased_exprs(
                broken=f"({rule.broken_if})",
                amount=f"CAST({rule.amount} AS DECIMAL(38, 3))",
            ),
        )
        for rule in rules
    )
    return (
        df.filter(" OR ".join(f"({rule.broken_if})" for rule in rules))
        .select("*", F.inline(F.array(*rule_results)))
        .filter("broken")
        .selectExpr("rule_name", *_get_identifier_columns(rules[0].table), "amount")
    )


def failed_rows(
    spark: SparkSession, data_dir: str, rules: Sequence[BusinessRule] = BUSINESS_RULES
) -> DataFrame:
    """Report the sales, purchase, stock and video rows that violate a business rule, and by how much.

    These are the rows counted by the business checks; a row may violate several rules. ``amount`` is the negative
    value itself, the excess units received, or the number of days by which a receipt precedes its order.
    """
    tables = open_tables(spark, data_dir)
    return union_by_name(
        *(
            find_rule_violations(tables.table(name), table_rules)
            for name, table_rules in group_checks_by_table(rules).items()
        )
    )


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, relationship: Relationship
) -> DataFrame:
    """Return rows whose foreign key has no parent. Rows are joined to the orphan keys only, not the parent table."""
    orphan_keys = find_orphan_keys(child, parent, relationship.column).select(
        relationship.column
    )
    child_keys = child.selectExpr(
        *_get_identifier_columns(relationship.table), relationship.column
    )
    return salted_join(
        child_keys,
        orphan_keys,
        [relationship.column],
        spread_by="row_id, row_date",
        how="left_semi",
    ).selectExpr(
        f"'{relationship.table}' AS table_name",
        "row_id",
        "row_date",
        f"{relationship.column} AS missing_key",
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact rows that reference a product or video missing from gold.

    These are the rows counted by the relationship tests. Ids must match exactly, so an extra space or leading zero
    creates an orphan, whereas a null id or an inactive product does not.
    """
    get_table = cache(open_tables(spark, data_dir).table)
    return union_by_name(
        *(
            find_orphan_rows(get_table(rel.table), get_table(rel.parent), rel)
            for rel in RELATIONSHIPS
        )
    )


def suggest_parent_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Suggest a parent key for each orphan value of ``column``, ignoring case, surrounding spaces and leading zeros.

    If several parents match, ``candidates`` holds the count and no key is suggested.
    """
    normalised_key = f"trim(LEADING '0' FROM upper(trim({column})))"
    candidates = parent.groupBy(*aliased_exprs(plain=normalised_key)).agg(
        *aliased_exprs(candidates="count(*)", first=f"min({column})")
    )
    orphan_keys = find_orphan_keys(child, parent, column).selectExpr(
        "*", f"{normalised_key} AS plain"
    )
    return orphan_keys.join(candidates, "plain", "left").selectExpr(
        f"{column} AS missing_key",
        "orphans",
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, first, NULL) AS likely_key",
    )


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each product id missing from the product master, with the number of affected rows.

    ``likely_key`` is the single product id that differs only in case, surrounding spaces or leading zeros. It is null
    if there are zero or multiple ``candidates``. No data is modified: fixes belong in the source system.
    """
    tables = open_tables(spark, data_dir)
    fact_keys = [
        tables.table(rel.table).select(rel.column)
        for rel in RELATIONSHIPS
        if rel.parent == "dim_product"
    ]
    return suggest_parent_keys(
        union_by_name(*fact_keys), tables.table("dim_product"), "product_id"
    )
