"""Helpers for adding an operator's result columns to its input rows without column name collisions."""

from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs, quoted


def pack_rows(rows: DataFrame, **expressions: str) -> DataFrame:
    """Nest the input columns in an ``original`` struct so they cannot collide with the given working columns."""
    return rows.select(*aliased_exprs(original="struct(*)", **expressions))


def unpack_rows(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Expand the ``original`` struct and add the result columns.

    A result replaces an original column with the same name (matched case-insensitively) and keeps its position.
    """
    columns = {}
    for name in rows.schema["original"].dataType.names:
        columns[name.lower() if name.lower() in result_exprs else name] = (
            f"original.{quoted(name)}"
        )
    return rows.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for name, expr in (columns | result_exprs).items()
        )
    )
