"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, in order: ``df.agg(*aliased_exprs(units="sum(qty)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct of the given columns. Structs compare field by field; nulls sort first and compare equal."""
    return f"struct({', '.join(map(quoted, columns))})"
