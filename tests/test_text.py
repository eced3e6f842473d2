"""Test the text functions. All sample texts are synthetic."""

import re
from decimal import Decimal
from random import Random

from supplylake.frames import create_local_dataframe
from supplylake.functions.text import has_content, prices, words

CURRENCY_MARKERS = {
    "€": "EUR",
    "$": "USD",
    "₺": "TRY",
    "EUR": "EUR",
    "USD": "USD",
    "TRY": "TRY",
}


def apply(spark, build_expr, texts) -> list:
    df = create_local_dataframe(spark, [(text,) for text in texts], "text STRING")
    return [row[0] for row in df.selectExpr(build_expr("text")).collect()]


def test_only_unicode_space_separators_count_as_blank(spark):
    texts = ["", "  ", "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", "\t", " \n", " a "]
    assert apply(spark, has_content, texts) == [False, False, False, True, True, True]


def test_text_is_tokenized_into_lowercase_alphanumeric_words(spark):
    assert apply(spark, words, ["Très CHER, 2x!🙂ok_go", "..."]) == [
        ["très", "cher", "2x", "ok", "go"],
        [],
    ]


def test_price_extraction_requires_currency_marker_and_plain_amount(spark):
    texts = [
        "€5 or 7,5 usd",
        "5 € 6",
        "$ 5 EUR",
        "1.299,00 €",
        "5 euros",
        "€  5",
        "-3₺",
    ]
    assert [
        list(map(tuple, extracted_prices))
        for extracted_prices in apply(spark, prices, texts)
    ] == [
        [("EUR", 5), ("USD", Decimal("7.5"))],
        [("EUR", 5), ("EUR", 6)],
        [("USD", 5)],
        [],
        [],
        [],
        [("TRY", 3)],
    ]


def scan_prices(text: str) -> list[tuple]:
    extracted_prices = []
    for number_match in re.finditer(r"[0-9]+([.,][0-9]+)*", text):
        prefix = text[: number_match.start()].removesuffix(" ")
        suffix = text[number_match.end() :].removeprefix(" ")
        markers = [prefix[-1:], "" if prefix[-4:-3].isalpha() else prefix[-3:]]
        markers += [suffix[:1], "" if suffix[3:4].isalpha() else suffix[:3]]
        currency = next(
            (
                CURRENCY_MARKERS[marker.upper()]
                for marker in markers
                if marker.upper() in CURRENCY_MARKERS
            ),
            None,
        )
        if currency and re.fullmatch(
            r"[0-9]{1,9}([.,][0-9]{1,2})?", number_match.group()
        ):
            extracted_prices.append(
                (currency, Decimal(number_match.group().replace(",", ".")))
            )
    return extracted_prices


def test_price_extraction_matches_reference_implementation(spark):
    rng = Random(1)
    tokens = [
        "5",
        "12",
        "12345678",
        ".",
        ",",
        " ",
        " ",
        "€",
        "$",
        "₺",
        "eur",
        "USD",
        "Try",
        "é",
        "-",
    ]
    texts = ["".join(rng.choices(tokens, k=12)) for _ in range(1500)]
    assert [
        list(map(tuple, extracted_prices))
        for extracted_prices in apply(spark, prices, texts)
    ] == list(map(scan_prices, texts))
