"""Column expressions for semi-structured bike records.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Records are ``VARIANT`` values parsed from JSON
text; fields are read by path and coerced by the rules the loader relies on:

* keys are decimal text whether the source wrote a number or a digit string,
* text attributes keep strings as they are and render other JSON values as
  their compact JSON text,
* flags accept only JSON booleans and the exact strings ``"true"``/``"false"``,
* epoch fields accept only JSON numbers, dropping any fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line classes produced by :func:`line_kind`.
BLANK = "blank"
OBJECT = "object"
ARRAY = "array"
UNPARSABLE = "unparsable"
REPEATED_KEY = "repeated_key"
NOT_OBJECT = "not_object"
# Reasons for rejecting a line, in the order they are tested.
BAD_LINE_REASONS = (UNPARSABLE, REPEATED_KEY, NOT_OBJECT)

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sealed(text: Column) -> tuple[Column, Column]:
    """The text as the first of two elements of an array, and the second: a checksum of the text.

    Spark's JSON parsers stop at the end of the first value and ignore what follows. Inside the array, text
    after that value either breaks the syntax or keeps the checksum from being the second element.
    """
    seal = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")), seal


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; NULL for repeated keys and unless the whole text is one JSON value."""
    array, seal = _sealed(_col(text))
    parsed = F.try_parse_json(array)
    whole = F.try_variant_get(parsed, "$[1]", "string") == seal
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))


def is_json(text: Column | str) -> Column:
    """Whether the whole text is one JSON value, repeated keys allowed."""
    array, seal = _sealed(_col(text))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.get(F.from_json(array, "array<string>", strict), F.lit(1)) == seal, F.lit(False))


def is_blank(text: Column | str) -> Column:
    """True for an empty or white-space-only line."""
    return F.regexp_like(_col(text), F.lit(r"^\s*$"))


def variant_type(value: Column) -> Column:
    """Spark's name for the type of a variant value (``OBJECT<...>``, ``BIGINT``...)."""
    return F.schema_of_variant(value)


def _is_object(value: Column) -> Column:
    return F.startswith(variant_type(value), F.lit("OBJECT"))


def line_kind(text: Column | str, parsed: Column) -> Column:
    """Classify one line of a landed NDJSON file.

    ``parsed`` must be :func:`parse` of ``text``. A valid line is an object or
    an array whose elements are all objects; anything else is one of
    :data:`BAD_LINE_REASONS`.
    """
    text = _col(text)
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: _is_object(e))
    return (
        F.when(is_blank(text), F.lit(BLANK))
        .when(parsed.isNull() & ~is_json(text), F.lit(UNPARSABLE))
        .when(parsed.isNull(), F.lit(REPEATED_KEY))
        .when(first == "{", F.lit(OBJECT))
        .when((first == "[") & all_objects, F.lit(ARRAY))
        .otherwise(F.lit(NOT_OBJECT))
    )


def elements(parsed: Column, kind: Column) -> Column:
    """The records a valid line holds: the object itself, or the array's elements."""
    return (
        F.when(kind == OBJECT, F.array(parsed))
        .when(kind == ARRAY, F.try_variant_get(parsed, "$", "array<variant>"))
    )


def field(record: Column, name: str) -> Column:
    """The raw variant at top-level field ``name`` (case-sensitive), NULL when missing."""
    return F.try_variant_get(record, f"$.{name}", "variant")


def text_field(record: Column, name: str) -> Column:
    """A field as text: strings as they are, other JSON values as compact JSON, null as NULL."""
    return F.try_variant_get(record, f"$.{name}", "string")


def key_field(record: Column, name: str = "id") -> Column:
    """A natural key as decimal text.

    JSON integers give their digits; strings of ASCII digits give the number
    they spell, without leading zeros. Every other value gives NULL.
    """
    raw = field(record, name)
    kind = variant_type(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    integral = kind.isin(*_INTEGER_TYPES) | F.regexp_like(kind, F.lit(r"^DECIMAL\(\d+,0\)$"))
    digits = (kind == "STRING") & F.regexp_like(as_text, F.lit(r"^[0-9]+$"))
    return (
        F.when(integral, as_text)
        .when(digits, F.regexp_replace(as_text, r"^0+(?=[0-9])", ""))
    )


def flag_field(record: Column, name: str) -> Column:
    """A boolean flag: JSON true/false or exactly the strings "true"/"false"; else NULL."""
    raw = field(record, name)
    kind = variant_type(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
        .when((kind == "STRING") & (as_text == "true"), F.lit(True))
        .when((kind == "STRING") & (as_text == "false"), F.lit(False))
    )


def is_true(record: Column, name: str) -> Column:
    """True only for JSON true or the exact string "true"; never NULL."""
    return F.coalesce(flag_field(record, name), F.lit(False))


def number_field(record: Column, name: str) -> Column:
    """A JSON number as BIGINT with its fraction dropped; NULL for other values or overflow."""
    raw = field(record, name)
    kind = variant_type(raw)
    numeric = kind.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | F.startswith(kind, F.lit("DECIMAL"))
    return F.when(numeric, F.try_variant_get(raw, "$", "bigint"))


def normalized_text(text: Column | str) -> Column:
    """Case- and spacing-insensitive form: trimmed, inner white space runs collapsed, lower case."""
    collapsed = F.regexp_replace(_col(text), r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def strip_outer_array(value: Column) -> Column:
    """The elements of a top-level JSON array, or the value itself as a one-element array."""
    return F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
