"""Strict JSON parsing and value-preserving serialisation, built on Spark's lenient `from_json` and `to_json`."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from athlytics.functions.numbers import finite_or_null
from athlytics.schema import NUMBER_FIELDS, READING_COLUMNS

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
JAVA_EXPONENT_FORM = r"\A-?\d\.\d+E-?\d+\z"
NESTED_EXPONENT_FORM = r"(?s)\A[\[{].*\dE-?\d"
NUMBER = r"([-+.\deE]++)"
UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
END_KEY = "end_of_text"
SENTINEL = uuid.uuid4().hex


def _parse_strict(text: Column, value_type: str) -> Column:
    # `from_json` ignores trailing content after the first value. To detect it, wrap the input in an array whose
    # second element is a sentinel the input cannot forge. The sentinel only comes second if nothing trails the value.
    is_array = value_type.startswith("array")
    sentinel = f'["{SENTINEL}"]' if is_array else f'{{"{END_KEY}":"{SENTINEL}"}}'

    def has_sentinel(values: Column) -> Column:
        second = F.get(values, 1)
        return (F.get(second, 0) if is_array else second[END_KEY]) == SENTINEL

    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{value_type}>",
        STRICT_JSON_OPTIONS,
    )
    return F.get(F.get(F.filter(F.array(parsed), has_sentinel), 0), 0)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the text into a struct with schema `fields_ddl`, or return null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. String fields accept any value as JSON text.
    """
    return _parse_strict(text, f"struct<{fields_ddl}, {END_KEY} string>")


def get_string_field(parsed: Column, text: Column, name: str) -> Column:
    """A string field of a parsed object, in which a number like 1776886003.5 keeps its plain spelling, at any depth."""
    value = parsed[name]
    plain_notation = F.from_json(text, f"{name} variant")[name].cast("string")
    with_decimal_point = F.regexp_replace(plain_notation, r"\A-?\d+\z", "$0.0")
    restored = F.when(value.rlike(JAVA_EXPONENT_FORM), with_decimal_point)
    restored = restored.when(
        value.rlike(NESTED_EXPONENT_FORM), _extract_preserving_numbers(text, name)
    )
    return F.coalesce(F.when(value.contains("E"), restored), value)


def _extract_preserving_numbers(text: Column, name: str) -> Column:
    # The parser reformats numbers inside objects and arrays, so mask them as sentinel-prefixed strings while parsing.
    masked = F.regexp_replace(text, UP_TO_NUMBER + NUMBER, f'$1"{SENTINEL}$2"')
    return F.regexp_replace(
        F.from_json(masked, f"{name} string")[name], f'"{SENTINEL}{NUMBER}"', "$1"
    )


def _keep_opening_quotes(text: Column) -> Column:
    # "12" and 12 are indistinguishable when parsed as strings. Prefixing every string's content with an
    # escaped quote lets the first character of each value identify its type.
    return F.regexp_replace(text, JSON_STRING, r'"\\"$1"')


def parse_marked_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map, preserving order and duplicate keys; null for other input.

    Keys and string values keep their opening quote so that `json_type` can identify them.
    """
    return _parse_strict(_keep_opening_quotes(text), "map<string,string>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a value produced by `parse_marked_fields`."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def document_objects(text: Column) -> Column:
    """Extract a document's objects as JSON strings. Return null unless the document is a single object or an array."""
    is_object = text.rlike(r"\A\s*\{")
    array_json = F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(
        text
    )
    # Once parsed as text, a string starting with a brace looks like an object. Only that case needs a second parse.
    ambiguous = text.contains('"{') | text.contains('"\\u007')

    def filter_objects(values: Column) -> Column:
        marked = F.when(
            ambiguous, _parse_strict(_keep_opening_quotes(array_json), "array<string>")
        ).otherwise(values)
        objects = F.zip_with(
            values,
            marked,
            lambda value, marked_value: F.when(marked_value.startswith("{"), value),
        )
        return F.when(
            ~is_object | (F.array_size(values) == 1), F.array_compact(objects)
        )

    return F.transform(
        F.array(_parse_strict(array_json, "array<string>")), filter_objects
    )[0]


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def to_single_line(text: Column) -> Column:
    """Replace line breaks with tabs, which keeps valid JSON valid and invalid JSON invalid."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )


def encode_reading() -> Column:
    """Serialise a reading as one line of standard JSON, with all six keys in order and null for non-finite numbers."""
    values = (
        finite_or_null(F.col(name)).alias(name) if name in NUMBER_FIELDS else name
        for name in READING_COLUMNS
    )
    return F.to_json(F.struct(*values), KEEP_NULLS_OPTIONS)


def reading_digest() -> Column:
    """Compute a SHA-256 hex digest that matches for equal readings, treating null as equal to null and NaN to NaN."""
    # Adding zero normalises -0.0 to 0.0 so that both hash the same.
    values = (
        (F.col(name) + 0.0).alias(name) if name in NUMBER_FIELDS else name
        for name in READING_COLUMNS
    )
    return F.sha2(F.to_json(F.struct(*values)), 256)
