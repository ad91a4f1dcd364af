"""JSON typing on Spark's VARIANT type.

A record value is parsed once with ``try_parse_json``; fields are then read
from the binary variant without re-parsing. ``schema_of_variant`` of a single
field tells a JSON string from a number, ``null`` or an absent field, which a
plain ``from_json`` with string fields cannot do (it would turn ``17`` and
``"17"`` into the same text).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that schema_of_variant gives JSON numbers (decimals carry their
# precision and scale, as in DECIMAL(3,1)).
_INTEGRAL_AND_FLOAT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def parse_json_value(value: Column) -> Column:
    """Variant of a JSON text, or null when the text is null or not one valid JSON value.

    The parser ignores what follows the first value. An object whose only closing brace
    ends the text has nothing behind it. Any other text is parsed as the first element of
    an array that its own hash closes, which no text holds, so one with anything behind
    its value fails.
    """
    others = F.replace(value, F.lit("}"), F.lit(""))
    flat = value.startswith("{") & value.endswith("}") & (F.octet_length(others) == F.octet_length(value) - 1)
    return F.when(flat, F.try_parse_json(value)).otherwise(_parse_with_end(value))


def _parse_with_end(value: Column) -> Column:
    end = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), end.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(parsed, "$[1]", "long") == end) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_json_object_text(value: Column) -> Column:
    """True when the text's first non-blank character opens a JSON object.

    Combined with a successful parse this tells an object from an array,
    string or number at the top level, without rendering the whole variant.
    """
    return value.startswith("{") | value.rlike(r"^[ \t\r\n]*\{")


def json_field(variant: Column, path: str) -> Column:
    """The variant at a JSON path, null when absent."""
    return F.try_variant_get(variant, path, "variant")


def json_type(variant: Column, path: str) -> Column:
    """Type name of the JSON value at a path.

    ``STRING``, a number type such as ``BIGINT`` or ``DECIMAL(3,1)``, ``VOID``
    for a JSON null, ``OBJECT<...>``/``ARRAY<...>``, or null when absent.
    """
    return F.schema_of_variant(json_field(variant, path))


def is_string_type(type_name: Column) -> Column:
    """Whether a ``json_type`` result names a JSON string."""
    return F.coalesce(type_name == F.lit("STRING"), F.lit(False))


def is_number_type(type_name: Column) -> Column:
    """Whether a ``json_type`` result names a JSON number."""
    return F.coalesce(
        type_name.isin(_INTEGRAL_AND_FLOAT_TYPES) | type_name.startswith("DECIMAL("), F.lit(False)
    )


def is_json_string(variant: Column, path: str) -> Column:
    return is_string_type(json_type(variant, path))


def is_json_number(variant: Column, path: str) -> Column:
    return is_number_type(json_type(variant, path))


def is_json_object(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path).startswith("OBJECT"), F.lit(False))


def json_text(variant: Column, path: str) -> Column:
    """The value at a path as text: a string's content, a number's digits."""
    return F.try_variant_get(variant, path, "string")


def json_double(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "double")
