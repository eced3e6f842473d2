"""Strict, lossless parsing of JSON objects.

By default, Spark's parser converts fractional numbers to doubles, accepts ``NaN`` and single quotes, and ignores
trailing content after the first object.
"""

# RFC 8259 tokens. The parser preserves integers other than -0 verbatim.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

FLAT_OBJECT_PATTERN = (
    rf'\A\{{(?:{STRING_PATTERN}|[^"{{}}0-9-]++|{INTEGER_PATTERN})*+\}}\z'
)
NEXT_FLOAT_PATTERN = rf'\G((?:{STRING_PATTERN}|[^"0-9-]++|{INTEGER_PATTERN})*+)({NUMBER_PATTERN})(?=\s*+[,}}\]])'


def parse_json_strict(text: str, schema: str) -> str:
    """Parse exactly one standard JSON object, preserving numbers verbatim. Any other input yields null.

    Most inputs are flat objects of strings and integers and go straight to the parser. Any other input counts as a
    single value only if wrapping it in an array gives one element, and appending another element gives two.
    """
    is_single_value = f"json_array_length('[' || {text} || ']') = 1 AND json_array_length('[' || {text} || ',0]') = 2"
    with_quoted_floats = (
        f"""regexp_replace({text}, r'{NEXT_FLOAT_PATTERN}', '$1"$2"')"""
    )
    normalized_json = f"CASE WHEN {text} RLIKE r'{FLAT_OBJECT_PATTERN}' THEN {text} WHEN {is_single_value} THEN {with_quoted_floats} END"
    return f"from_json({normalized_json}, '{schema}', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
