"""Strict parsing of JSON objects whose fields may have any type.

The single-field helpers take and return Spark SQL strings, like those in ``numbers``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, to_column, let
from wattledger.functions.numbers import (
    parse_decimal,
    parse_lenient_number,
    parse_integer,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(json_text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of variants; null for any other input.

    Field names are case-sensitive, the last duplicate key wins, and unlisted fields are dropped.
    Spark stops parsing after the first value and ignores trailing content. To reject such input, it
    is wrapped in an array and accepted only if the second element parses as the input's checksum.
    """
    checksum = F.xxhash64(json_text).cast("string")
    wrapped = F.concat(
        F.lit("["),
        to_column(json_text),
        F.lit(',{"_checksum":"'),
        checksum,
        F.lit('"}]'),
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    parsed = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _checksum: string>>", _STRICT_JSON_OPTIONS
    )
    return let(
        parsed,
        lambda elements: F.when(
            F.get(elements, 1)["_checksum"] == checksum, elements[0]
        ),
    )


def is_missing_or_null(field: str) -> str:
    """Check whether a field is missing or is JSON ``null``."""
    return f"({field} IS NULL OR is_variant_null({field}))"


def cast_json_field(field: str, data_type: str) -> str:
    """Cast a variant field to ``data_type``; null if the value is incompatible.

    The string type requires a JSON string. Numeric types also accept numeric strings.
    """
    variant_type = f"schema_of_variant({field})"
    as_string = f"CAST({field} AS string)"
    converted = f"try_cast({field} AS {data_type})"
    if data_type == "string":
        return f"CASE WHEN {variant_type} = 'STRING' THEN {as_string} END"
    if data_type == "double":
        parsed = parse_decimal(as_string)
        return f"CASE {variant_type} WHEN 'STRING' THEN {parsed} WHEN 'BOOLEAN' THEN NULL ELSE {converted} END"
    return f"if({variant_type} = 'BIGINT', {converted}, {parse_integer(as_string, data_type)})"


def coerce_to_double(field: str) -> str:
    """Coerce a variant field to a double: ``true`` becomes 1 and any other non-numeric value becomes 0."""
    parsed = parse_lenient_number(f"CAST({field} AS string)")
    as_double = f"if(schema_of_variant({field}) = 'STRING', {parsed}, try_cast({field} AS double))"
    return f"coalesce({as_double}, 0D)"
