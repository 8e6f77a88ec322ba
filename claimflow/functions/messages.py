"""Strict parsing of JSON message payloads.

Spark's parser stops after the first value and ignores trailing content. To detect it, each payload
is parsed as the first element of an array whose second element must be a sentinel. The sentinel is
the payload's own hash, so the payload cannot contain it.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NON_STRING_JSON = r"^(?:[\[{]|(?:true|false|-?\d++(?:[.eE].*)?)\z)"


def parse_with_sentinel(payload: Column, field_names: Iterable[str]) -> Column:
    """Parse a payload into a ``[fields, sentinel]`` array, reading the named fields as strings."""
    sentinel_suffix = F.concat(
        F.lit(',{"_mark":"'), _build_sentinel(payload), F.lit('"}]')
    )
    fields_ddl = "".join(f"{name} string, " for name in field_names)
    wrapped = F.concat(
        F.lit("["), F.try_validate_utf8(payload.cast("string")), sentinel_suffix
    )
    return F.from_json(
        wrapped, f"array<struct<{fields_ddl}_mark string>>", _STRICT_JSON_OPTIONS
    )


def extract_json_fields(parsed: Column, payload: Column) -> Column:
    """Extract the fields struct from the output of ``parse_with_sentinel``.

    Returns null unless the payload is a single UTF-8 JSON object.
    """
    has_sentinel = (F.size(parsed) == 2) & (
        F.get(parsed, 1)["_mark"] == _build_sentinel(payload)
    )
    return F.when(has_sentinel, F.get(parsed, 0))


def get_string_field(fields: Column, name: str, payload: Column) -> Column:
    """Return a field's value if it is a JSON string, otherwise null.

    ``7`` and ``"7"`` are identical once read as strings. Only these rare ambiguous values are
    parsed again to check their JSON type.
    """
    json_type = F.schema_of_variant(
        F.from_json(payload.cast("string"), f"{name} variant")[name]
    )
    return F.when(
        ~fields[name].rlike(_NON_STRING_JSON) | (json_type == "STRING"), fields[name]
    )


def get_numeric_field(fields: Column, name: str) -> Column:
    """Return a field as a double if it is a JSON number or a decimal string, otherwise null."""
    return F.when(fields[name].rlike(_DECIMAL_NUMBER), fields[name].try_cast("double"))


def _build_sentinel(payload: Column) -> Column:
    return F.hex(F.xxhash64(payload))
