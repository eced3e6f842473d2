"""Salted joins for skewed keys, null-safe joins and as-of joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 1000
MAX_SALTS = 4096


def lookup(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a dimension of any size to facts that may be heavily skewed on a join key, including null.

    Facts are counted per key first. Hot keys are salted in proportion to their row counts, and only their dimension
    rows are replicated. Any other key has at most ``ROWS_PER_SALT`` rows or under 1 / ``MAX_HOT_KEYS`` of the facts, and
    is joined unsalted. The salt is a hash of the ``spread_by`` expression, so it is deterministic across task retries.
    """
    frequent_keys = (
        facts.groupBy(*key)
        .agg(*aliased_exprs(_rows="count(*)"))
        .filter(f"_rows > {ROWS_PER_SALT}")
    )
    hot_keys = frequent_keys.orderBy(F.desc("_rows"), *key).limit(MAX_HOT_KEYS)
    salt_counts = F.broadcast(
        hot_keys.select(
            *key,
            *aliased_exprs(
                _salts=f"int(least(ceil(_rows / {ROWS_PER_SALT}), {MAX_SALTS}))"
            ),
        )
    )
    facts, dimension = (
        join_null_safe(df, salt_counts, key, "left") for df in (facts, dimension)
    )
    salted_df = facts.selectExpr(
        "* EXCEPT (_salts)", f"pmod(hash({spread_by}), coalesce(_salts, 1)) AS _salt"
    )
    replicated_df = dimension.selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*key, "_salt"], "left").drop("_salt")


def salted_join(
    many: DataFrame,
    few: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
    salts: int = 16,
) -> DataFrame:
    """Join with a fixed number of salts per key. Use for streams, or when ``few`` is cheap to replicate.

    Keys are not counted first. Spark still broadcasts ``few`` if it is small enough; otherwise, adaptive query
    execution can split the salted partitions further.
    """
    salted_df = many.selectExpr("*", f"pmod(hash({spread_by}), {salts}) AS _salt")
    replicated_df = few.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the key columns from the left side."""
    aliases = {column: f"_right_{column}" for column in key}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    date_col: str,
    through: date,
) -> DataFrame:
    """Join each event up to ``through`` to the latest change for its key on or before its ``date_col``.

    ``changes`` must have at most one row per key and day. Each change is exploded into the weeks in which it is valid
    and the join is on key and week, so an event has at most seven candidate matches and a hot key's events are never
    all sorted together.
    """
    week_bin = "floor(unix_date({}) / 7)".format
    next_change_date = (
        f"lead({date_col}) OVER (PARTITION BY {', '.join(key)} ORDER BY {date_col})"
    )
    value_cols = [
        column for column in changes.columns if column not in (*key, date_col)
    ]
    intervals = changes.selectExpr(
        *(f"{column} AS _{column}" for column in key),
        f"{date_col} AS _from",
        f"coalesce({next_change_date} - 1, DATE'{through}') AS _through",
        *value_cols,
    ).selectExpr(
        "*", f"explode(sequence({week_bin('_from')}, {week_bin('_through')})) AS _week"
    )
    key_condition = " AND ".join(f"{column} = _{column}" for column in key)
    join_condition = f"{key_condition} AND {week_bin(date_col)} = _week AND {date_col} >= _from AND {date_col} <= _through"
    return events.join(intervals, F.expr(join_condition), "left").selectExpr(
        *events.columns, *value_cols
    )
