"""Tests for strict JSON parsing and exact numeric parsing. The malformed inputs are synthetic."""

from decimal import Decimal

from supplylake.frames import create_local_dataframe
from supplylake.functions.cells import read_bigint, read_decimal, read_integer
from supplylake.functions.json_text import parse_json_strict
from tests.compare import assert_rows_equal

NUMBER_LITERALS = [
    "12.50",
    "1e3",
    "9007199254740993.0",
    "1e30",
    "-0",
    "-0.0E+0",
    "123456789012345678901234567890",
    "7",
]
MALFORMED_PAYLOADS = [
    '{"v":"t1"}}',
    '{"v":"t1"}{"x":1}',
    '{"v":"t1","x":NaN}',
    '{"v":"t1"},{"x":1}',
    '{"v":"t1"}]',
]
MALFORMED_PAYLOADS += [
    "{'v':'t1'}",
    '{"v":"t1","x":01.5}',
    '{"v":"t1",1.5:2}',
    '{"v":"t1","x":1.}',
    '[{"v":"t1"}]',
    '{"v":"t1"',
    "",
]


def test_strict_json_preserves_number_literals_and_returns_null_unless_single_object(
    spark,
):
    expected = {
        f'{{"a": 1, "b": 2.0, "v": {number} }}': number for number in NUMBER_LITERALS
    } | dict.fromkeys(MALFORMED_PAYLOADS)
    expected |= {
        ' {"x":{"y":[1.50]},"v":"a \\" 1.50, }"}\n': 'a " 1.50, }',
        '{"v":true}': "true",
        '{"v":null}': None,
    }
    expected['{"x":0.5,"v":"' + '\\"' * 50_000 + '"}'] = '"' * 50_000
    payloads_df = create_local_dataframe(spark, zip(expected), "payload STRING")
    assert_rows_equal(
        payloads_df.selectExpr(
            "payload", f"{parse_json_strict('payload', 'v STRING')}.v"
        ),
        expected.items(),
    )


def test_numeric_parsing_handles_arbitrarily_large_exponents(spark):
    zero_literals = [
        "1e-10000",
        "0e50",
        "-0.0E+99999999999999999999",
        "9e-99999999999999999999",
    ]
    expected = [(literal, 0, 0, 0) for literal in zero_literals] + [
        ("1e10000", None, None, None),
        (" 5e-4 ", 0, 0, Decimal("0.001")),
    ]
    expected.append((f"0.{'0' * 10_000}25e10001", 3, 3, Decimal("2.5")))
    raw_df = create_local_dataframe(spark, [row[:1] for row in expected], "cell STRING")
    assert_rows_equal(
        raw_df.selectExpr(
            "cell", read_integer("cell"), read_bigint("cell"), read_decimal("cell")
        ),
        expected,
    )
