"""Strict JSON parsing and typed field access.

Fields are declared as ``variant`` and converted individually, so a type mismatch nulls only that field.
A plain schema would coerce the number 5 to the string "5" or discard the rest of the document.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "'"
_VALUE_NAME = secrets.token_hex(16)
_CLOSING_NAME = secrets.token_hex(16)


def with_json(df: DataFrame, output_col: str, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one value matching ``schema``."""
    return df.withColumn(output_col, evaluate_once(_parse_json_strict(text, schema)))


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str], in_array: bool
) -> DataFrame:
    """Parse an object or array of objects like ``with_json``, reading the given ``fields`` as variants.

    A variant cannot hold an object with duplicate keys, and one such field would fail the whole document. Text that
    fails to parse is therefore reparsed with tagged strings. This fallback returns all nested objects as empty.
    """

    def build_schema(field_type: str, tag: str = "") -> str:
        fields_ddl = ", ".join(f"`{tag}{field}`: {field_type}" for field in fields)
        return f"array<struct<{fields_ddl}>>" if in_array else f"struct<{fields_ddl}>"

    def to_named_struct(variants: Column) -> Column:
        return F.struct(
            *(variants[index].alias(field) for index, field in enumerate(fields))
        )

    def untag_struct(tagged: Column) -> Column:
        variants = F.transform(
            F.array(*(tagged[_STRING_TAG + field] for field in fields)),
            _tagged_to_variant,
        )
        return F.when(
            tagged.isNotNull(), F.transform(F.array(variants), to_named_struct)[0]
        )

    parsed_tagged = _parse_json_strict(
        tag_strings(text), build_schema("string", _STRING_TAG)
    )
    fallback_structs = F.transform(
        parsed_tagged if in_array else F.array(parsed_tagged), untag_struct
    )
    value = F.coalesce(
        _parse_json_strict(text, build_schema("variant")),
        fallback_structs if in_array else fallback_structs[0],
    )
    return df.withColumn(output_col, evaluate_once(value))


def as_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer literal that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string_array(value: Column) -> Column:
    """Return the variant as a string array if it is a JSON array. Non-string elements become null."""
    return F.transform(value.try_cast("array<variant>"), as_string)


def is_missing_or_null(value: Column) -> Column:
    """Return true if the field is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def tag_strings(text: Column) -> Column:
    """Prefix every key and string value in JSON text with a tag.

    When parsed as ``map<string,string>``, the tag distinguishes "1" from 1 for fields not known in advance.
    Variants are unsuitable here because they reject nested objects with duplicate keys.
    """
    return F.regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_TAG}$1"')


def untag(tagged: Column) -> Column:
    """Strip the tag prefix from a JSON key or string value."""
    return F.substr(tagged, F.lit(len(_STRING_TAG) + 1))


def get_tagged_json_type(tagged: Column) -> Column:
    """Return the type name of a value from tagged JSON."""
    first_char = F.substring(tagged, 1, 1)
    return (
        F.when(tagged.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Parse JSON in an envelope, as top-level ``from_json`` coerces objects to arrays and ignores trailing text.

    Input that escapes the envelope adds a key or drops the last one. The keys are random, so it cannot spoof them.
    """
    envelope = F.concat(
        F.lit(f'{{"members":{{"{_VALUE_NAME}":'),
        text,
        F.lit(f',"{_CLOSING_NAME}":null}}}}'),
    )
    parsed = F.from_json(
        envelope,
        f"members map<string, {schema}>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(result: Column) -> Column:
        is_valid = result["unparsed"].isNull() & (
            F.map_keys(result["members"]) == F.lit([_VALUE_NAME, _CLOSING_NAME])
        )
        return F.when(is_valid, result["members"][_VALUE_NAME])

    return F.transform(F.array(parsed), unwrap_envelope)[0]


def _tagged_to_variant(tagged: Column) -> Column:
    def to_shallow_variant(value: Column) -> Column:
        non_string = F.try_parse_json(
            F.when(F.substring(value, 1, 1).isin("{", "["), "{}").otherwise(value)
        )
        return F.when(
            value.startswith(_STRING_TAG), untag(value).cast("variant")
        ).otherwise(non_string)

    elements = F.transform(F.from_json(tagged, "array<string>"), to_shallow_variant)
    return F.when(tagged.startswith("["), elements.cast("variant")).otherwise(
        to_shallow_variant(tagged)
    )
