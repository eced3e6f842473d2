"""DuckDB SQL reference implementations that tests use to cross-check Spark jobs with exact results.

Each function's SQL is stored in ``sql/<function name>.sql`` next to its module. It reads the extracts through views
of the same name and may use the layers and business terms defined in ``sources/sql/layers.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

LAYERS_SQL_PATH = Path(__file__).parent / "sources" / "sql" / "layers.sql"


def prepend_layer_ctes(statement: str) -> str:
    """Prepend the shared layer CTEs to a SQL statement."""
    return f"{LAYERS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def build_crosscheck_sql(query: Callable) -> str | None:
    """Return self-contained SQL equivalent to ``query``, or None if it has no SQL file (its result is not exact)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_layer_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )
