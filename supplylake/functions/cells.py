"""Parse raw string cells into typed values.

Spark's casts are both too lenient (``2025-03`` as a date, non-ASCII digits) and too strict (rejecting ``3.0`` as an
integer), so each type first validates the cell against a regex. An invalid cell parses to null and never raises;
``CellType.unreadable`` distinguishes it from an empty one.
"""

from collections.abc import Callable
from dataclasses import dataclass

# Accepted formats for numbers, dates and ISO 8601 timestamps. Surrounding spaces are ignored.
DIGITS_PATTERN = r"\A[0-9]{1,9}\z"
MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = rf"\A *{MANTISSA_PATTERN} *\z"
EXPONENT_PATTERN = rf"\A *{MANTISSA_PATTERN}[eE][+-]?[0-9]++ *\z"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"\A *{ISO_DATE_PATTERN} *\z"
TIMESTAMP_PATTERN = rf"\A *({ISO_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})? *\z"

# Accepted boolean literals, matched case-insensitively.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def read_decimal(cell: str, precision: int = 18, scale: int = 3) -> str:
    """Parse a decimal, rounding half away from zero to ``scale`` places.

    Exponents can be arbitrarily large, so the magnitude is range-checked as a double before the exact decimal cast.
    """
    magnitude = f"abs(try_cast({cell} AS DOUBLE))"
    range_checked = f"CASE WHEN {magnitude} < 1e-{scale + 1} THEN '0' WHEN {magnitude} < 1e{precision + 1} THEN {cell} END"
    number = f"if({cell} RLIKE r'{NUMBER_PATTERN}', {cell}, if({cell} RLIKE r'{EXPONENT_PATTERN}', {range_checked}, NULL))"
    return f"try_cast({number} AS DECIMAL({precision}, {scale}))"


def _read_integral(cell: str, sql_type: str, digits: int) -> str:
    """Parse an integral type. Most cells are a few plain digits and take a fast path that skips the decimal cast."""
    rounded = f"try_cast({read_decimal(cell, digits, 0)} AS {sql_type})"
    return f"if({cell} RLIKE r'{DIGITS_PATTERN}', try_cast({cell} AS {sql_type}), {rounded})"


def read_integer(cell: str) -> str:
    """Parse a 32-bit integer: ``3``, ``3.0``, ``2.5`` and ``3e0`` all yield 3."""
    return _read_integral(cell, "INT", digits=10)


def read_bigint(cell: str) -> str:
    """Parse a 64-bit integer, accepting the same formats as ``read_integer``."""
    return _read_integral(cell, "BIGINT", digits=19)


def read_boolean(cell: str) -> str:
    """Parse a boolean such as ``True``, ``n`` or ``1``."""
    true_pattern, false_pattern = (
        rf"r'\A *(?i:{'|'.join(values)}) *\z'" for values in (TRUE_VALUES, FALSE_VALUES)
    )
    return f"CASE WHEN {cell} RLIKE {true_pattern} THEN true WHEN {cell} RLIKE {false_pattern} THEN false END"


def read_date(cell: str) -> str:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return f"try_cast(if({cell} RLIKE r'{DATE_PATTERN}', {cell}, NULL) AS DATE)"


def read_time(cell: str) -> str:
    """Parse an ISO 8601 timestamp as TIMESTAMP_NTZ. A time zone suffix is accepted but ignored."""
    local_time = f"regexp_extract({cell}, r'{TIMESTAMP_PATTERN}', 1)"
    return f"try_cast(if({cell} RLIKE r'{TIMESTAMP_PATTERN}', {local_time}, NULL) AS TIMESTAMP_NTZ)"


@dataclass(frozen=True)
class CellType:
    """A column type and its parser. An unparseable cell of a strict type fails the rebuild of its table."""

    name: str
    read: Callable[[str], str]
    strict: bool = True

    def unreadable(self, cell: str) -> str:
        return f"({cell} IS NOT NULL AND {self.read(cell)} IS NULL)"


TEXT = CellType("text", str, strict=False)
INTEGER = CellType("integer", read_integer)
COUNT = CellType("count", read_bigint, strict=False)
DECIMAL = CellType("decimal", read_decimal)
BOOLEAN = CellType("boolean", read_boolean)
DATE = CellType("date", read_date)
TIME = CellType("time", read_time)
