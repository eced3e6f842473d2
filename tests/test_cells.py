"""Tests for parsing strings into typed values. The malformed values are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplylake.frames import create_local_dataframe
from supplylake.functions.cells import (
    BOOLEAN,
    COUNT,
    DATE,
    DECIMAL,
    INTEGER,
    TIME,
    CellType,
)

PARSEABLE_VALUES = {
    INTEGER: {
        "3": 3,
        "3.0": 3,
        "2.5": 3,
        "-2.5": -3,
        " 4 ": 4,
        "7e0": 7,
        "+.5": 1,
        "5.": 5,
        "-2147483648": -(2**31),
    },
    COUNT: {"1e3": 1000, "7.6": 8, "-1": -1, "9223372036854775807": 2**63 - 1},
    DECIMAL: {
        "0.1235": Decimal("0.124"),
        "-0.1225": Decimal("-0.123"),
        "1E-4": 0,
        "999999999999999": 10**15 - 1,
    },
    BOOLEAN: {
        "True": True,
        " y ": True,
        "1": True,
        "T": True,
        "FALSE": False,
        "no": False,
        "0": False,
    },
    DATE: {
        "2025-03-09": date(2025, 3, 9),
        " 2024-02-29 ": date(2024, 2, 29),
        "1500-01-01": date(1500, 1, 1),
    },
    TIME: {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-02T10:00:00Z": datetime(2025, 1, 2, 10),
        "2025-01-02T10:00:00.25+07:00": datetime(2025, 1, 2, 10, 0, 0, 250000),
    },
}
UNPARSEABLE_VALUES = {
    INTEGER: [
        "n/a",
        "12,50",
        " ",
        "\t3",
        "3\n",
        "\N{FULLWIDTH DIGIT THREE}",
        "0x10",
        "1d",
        "NaN",
        "2147483647.5",
    ],
    COUNT: ["hidden", "1.2K", "9223372036854775808"],
    DECIMAL: ["1e15", "999999999999999.9995", "Infinity", "1e", "."],
    BOOLEAN: ["on", "2", "tru", "true\n"],
    DATE: [
        "2025-02-30",
        "2025-3-1",
        "2025-03",
        "2025/03/05",
        "2025-03-05T00:00:00",
        "0000-01-01",
    ],
    TIME: [
        "2025-01-02",
        "2025-01-02 10:00:00",
        "2025-01-02T24:00:00",
        "2025-01-02T10:00:00.1234567",
    ],
}


def read(spark, cell_type: CellType, cells) -> list[tuple]:
    df = create_local_dataframe(spark, [(cell,) for cell in cells], "cell STRING")
    return list(
        map(
            tuple,
            df.selectExpr(
                cell_type.read("cell"), cell_type.unreadable("cell")
            ).collect(),
        )
    )


@pytest.mark.parametrize("kind", PARSEABLE_VALUES, ids=lambda kind: kind.name)
def test_parses_supported_formats(spark, kind):
    assert read(spark, kind, PARSEABLE_VALUES[kind]) == [
        (value, False) for value in PARSEABLE_VALUES[kind].values()
    ]


@pytest.mark.parametrize("kind", UNPARSEABLE_VALUES, ids=lambda kind: kind.name)
def test_unparseable_values_are_nulled_and_flagged_but_nulls_are_not_flagged(
    spark, kind
):
    assert read(spark, kind, [None, *UNPARSEABLE_VALUES[kind]]) == [(None, False)] + [
        (None, True)
    ] * len(UNPARSEABLE_VALUES[kind])


def exact_decimal(cell: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell):
        return None
    value = Decimal(cell.strip()).quantize(
        Decimal("0.001"), ROUND_HALF_UP, Context(prec=200)
    )
    return value if abs(value) < 10**15 else None


NUMBER_LIKE_STRATEGY = st.from_regex(
    r" ?[+-]{0,2}[0-9]{0,17}[.,]?[0-9]{0,22}([eE][+-]?[0-1]?[0-9])? ?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(NUMBER_LIKE_STRATEGY, min_size=20, max_size=40))
def test_decimal_parsing_matches_exact_arithmetic(spark, cells):
    assert [value for value, _ in read(spark, DECIMAL, cells)] == list(
        map(exact_decimal, cells)
    )
