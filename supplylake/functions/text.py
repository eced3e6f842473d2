"""Tokenization and price extraction for free text."""

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Currency symbols mapped to ISO codes. Codes match case-insensitively unless adjacent to a letter.
CURRENCY_SYMBOLS = {"€": "EUR", "$": "USD", "₺": "TRY"}
CURRENCY_PATTERN = rf"([{''.join(CURRENCY_SYMBOLS)}]|(?<!\p{{L}})(?i:{'|'.join(CURRENCY_SYMBOLS.values())})(?!\p{{L}}))"

# Up to nine digits and two decimal places, and not part of a longer number such as 1.299,00.
AMOUNT_PATTERN = (
    r"(?<![0-9])(?<![0-9][.,])([0-9]{1,9}(?:[.,][0-9]{1,2})?)(?![.,]?[0-9])"
)

# The currency suffix is matched with a lookahead, so it can also be the prefix of the next amount.
PRICE_PATTERN = (
    rf"(?:{CURRENCY_PATTERN} ?)?{AMOUNT_PATTERN}(?=(?: ?{CURRENCY_PATTERN})?)"
)


def has_content(text: str) -> str:
    """Check whether the text contains anything besides Unicode space separators. Tabs and newlines count as content."""
    return rf"({text} RLIKE r'\P{{Zs}}')"


def words(text: str) -> str:
    """Split text into lowercase alphanumeric tokens, preserving order and accents."""
    return f"transform(regexp_extract_all({text}, r'{WORD_PATTERN}', 0), token -> lower(token))"


def prices(text: str) -> str:
    """Extract prices as an array of (currency, price) structs. A currency prefix takes precedence over a suffix."""
    prefixes, amounts, suffixes = (
        f"regexp_extract_all({text}, r'{PRICE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    currency_markers = f"zip_with({prefixes}, {suffixes}, (front, back) -> if(front = '', back, front))"
    symbol_cases = " ".join(
        f"WHEN '{symbol}' THEN '{code}'" for symbol, code in CURRENCY_SYMBOLS.items()
    )
    price_struct = f"""named_struct(
        'currency', CASE marker {symbol_cases} ELSE upper(marker) END,
        'price', CAST(replace(amount, ',', '.') AS DECIMAL(18, 3)))"""
    return f"filter(zip_with({currency_markers}, {amounts}, (marker, amount) -> {price_struct}), found -> found.currency != '')"
