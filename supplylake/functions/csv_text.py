"""SQL expressions that define how all incoming CSV text is parsed.

Outside quotes, a comma ends a cell, and LF, CRLF, CR or end of input ends a record. Lines containing only spaces and
tabs are skipped. A cell that starts with a quote is quoted up to the next unescaped quote: inside it, a doubled quote
is an escaped quote and everything else is preserved, including line endings. Text after the closing quote is part of
the cell. Other quotes, and backslashes, are literal characters.

Spark's CSV reader cannot follow these rules: it parses splittable and non-splittable files differently, and both
modes rewrite line endings inside quotes.
"""

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
UNQUOTED_TEXT_PATTERN = r"[^,\r\n]*+"
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")){UNQUOTED_TEXT_PATTERN}'
SIMPLE_CELL_PATTERN = r'(?:"[^",]*+"|[^",]*+)'
REMAINING_CELLS_PATTERN = rf"(?:[,\r\n]{CELL_PATTERN})*+\z"


def ends_outside_quotes(text: str, starts_quoted: bool = False) -> str:
    """Check that no quote is left open. The text starts at a record boundary, or inside quotes if ``starts_quoted``."""
    if starts_quoted:
        return rf"""({text} RLIKE r'\A{QUOTED_TEXT_PATTERN}"{UNQUOTED_TEXT_PATTERN}{REMAINING_CELLS_PATTERN}')"""
    return rf"""(NOT contains({text}, '"') OR {text} RLIKE r'\A{CELL_PATTERN}{REMAINING_CELLS_PATTERN}')"""


def records(text: str) -> str:
    """Split CSV text into raw records, stopping at the first one with an unterminated quote."""
    record_pattern = rf"\G(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({CELL_PATTERN}(?:,{CELL_PATTERN})*+)(?![^\r\n])"
    return f"regexp_extract_all({text}, r'{record_pattern}', 1)"


def split_line_into_records(line: str) -> str:
    """Like ``records``, for text with no open quotes or unquoted line feeds, which is almost always one record."""
    return rf"if(contains({line}, '\r') OR NOT {line} RLIKE r'[^ \t]', {records(line)}, array({line}))"


def split_cells(record: str) -> str:
    """Split a record into unquoted cells. Empty cells become empty strings."""
    cell_pattern = rf',(?:"({QUOTED_TEXT_PATTERN})")?({UNQUOTED_TEXT_PATTERN})'
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(',' || {record}, r'{cell_pattern}', {group})"
        for group in (1, 2)
    )
    parsed_cells = f"""zip_with({quoted_parts}, {unquoted_parts}, (inside, behind) -> replace(inside, '""', '"') || behind)"""
    # Fast path: if quotes only wrap whole cells with no embedded commas or quotes, strip them and split.
    is_simple = rf"""NOT contains({record}, '"') OR {record} RLIKE r'\A{SIMPLE_CELL_PATTERN}(?:,{SIMPLE_CELL_PATTERN})*+\z'"""
    return f"""if({is_simple}, split(replace({record}, '"'), ','), {parsed_cells})"""
