"""Parsers for numeric strings.

Spark's cast also accepts Java literals such as ``1.5f`` and ``0x1p3``, which are not valid agent
readings, so each parser validates against a regex before casting. Non-matching input yields null.

The parsers take and return Spark SQL strings. They are applied to about twenty fields at once, and
building that many expressions through the Python Column API takes longer than running a small job.
"""

_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EXACT_DOUBLE_LIMIT = 2**53


def _decimal_pattern(digits: str) -> str:
    return rf"[+-]?(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


_DECIMAL_PATTERN = _decimal_pattern(r"\d++")
_LENIENT_NUMBER_PATTERN = (
    _decimal_pattern(r"\d++(?:_\d++)*+") + r"|[+-]?(?i:infinity|inf|nan)"
)


def parse_decimal(text: str) -> str:
    """Parse a number with optional sign, decimal point, exponent and surrounding spaces as a double."""
    return f"CASE WHEN {_matches(text, _DECIMAL_PATTERN, ' ')} THEN try_cast({text} AS double) END"


def parse_padded_decimal(text: str) -> str:
    """Parse a decimal number surrounded by any whitespace, including line breaks."""
    value = f"try_cast(regexp_replace({text}, r'{_WHITE_SPACE}', '') AS double)"
    return (
        f"CASE WHEN {_matches(text, _DECIMAL_PATTERN, _WHITE_SPACE)} THEN {value} END"
    )


def parse_lenient_number(text: str) -> str:
    """Parse a padded number, also accepting digit separators (``1_000``), ``nan``, ``inf`` and ``infinity``."""
    value = f"try_cast(regexp_replace({text}, r'{_WHITE_SPACE}|_|[+-](?=[nN])', '') AS double)"
    return f"CASE WHEN {_matches(text, _LENIENT_NUMBER_PATTERN, _WHITE_SPACE)} THEN {value} END"


def parse_integer(text: str, data_type: str) -> str:
    """Parse a whole number, such as ``8.0``, as an integer type; null if it is fractional or overflows."""
    as_double = f"try_cast({text} AS double)"
    as_decimal = f"try_cast({text} AS decimal(38, 19))"

    def cast_if_integral(number: str) -> str:
        return f"CASE WHEN {number} = floor({number}) THEN try_cast({number} AS {data_type}) END"

    return f"""CASE WHEN NOT {_matches(text, _DECIMAL_PATTERN, " ")} THEN NULL
                    WHEN abs({as_double}) < {_EXACT_DOUBLE_LIMIT} THEN {cast_if_integral(as_double)}
                    WHEN abs({as_double}) < 1e19 THEN {cast_if_integral(as_decimal)} END"""


def _matches(text: str, pattern: str, padding: str) -> str:
    return rf"({text} RLIKE r'^{padding}*+(?:{pattern}){padding}*+\z')"
