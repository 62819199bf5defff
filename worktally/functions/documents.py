"""Strict JSON parsing, and normalization of arbitrarily nested JSON values to strings."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    crc32,
    exists,
    flatten,
    from_json,
    greatest,
    is_variant_null,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from worktally.functions.cells import LABEL_MEMBERS, LIST_SEPARATOR
from worktally.functions.parsing import empty_to_null

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark normalizes numbers when parsing: 10.0 becomes 10. To preserve the original formatting, every number except a
# plain integer is boxed as a string in a wrapper object before parsing, and unboxed when serializing back to JSON.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,37}+)(?![\d.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NUMBER_TO_BOX_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})'
_BOX_REPLACEMENT = '$1{"#number":true,"value":"$2"}'
_BOXED_NUMBER_PATTERN = rf'\{{"#number":true,"value":"({_NUMBER_PATTERN})"\}}'


def parse_document(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into ``struct<body: struct<fields_ddl>, seal: long, misfit: string>``.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in an envelope
    ending with a checksum sentinel (``seal``), which a strict parser reaches only if the input is exactly one
    well-formed value; :func:`is_well_formed` checks this. ``misfit`` is the corrupt record column, set if any part
    of the input could not be parsed with the schema.
    """
    envelope = _wrap_with_sentinel(
        regexp_replace(text, _NUMBER_TO_BOX_PATTERN, _BOX_REPLACEMENT), crc32(text)
    )
    return from_json(
        envelope,
        f"body struct<{fields_ddl}>, seal long, misfit string",
        STRICT_JSON_OPTIONS,
    )


def is_well_formed(text: Column, parsed: Column) -> Column:
    """Return whether all of ``text`` is well-formed JSON, given its :func:`parse_document` result."""
    # After a schema mismatch, from_json continues even past syntax errors. The variant parser always rejects them.
    strict_sentinel = try_variant_get(
        try_parse_json(_wrap_with_sentinel(text, crc32(text))), "$.seal", "long"
    )
    sentinel = when(parsed["misfit"].isNull(), parsed["seal"]).otherwise(
        strict_sentinel
    )
    return coalesce(sentinel == crc32(text), lit(False))


def to_json_text(value: Column) -> Column:
    """Serialize a parsed value to compact JSON, preserving number formatting. Variant keys are sorted."""
    return regexp_replace(to_json(value), _BOXED_NUMBER_PATTERN, "$1")


def is_object(value: Column) -> Column:
    """Return whether a variant is an object."""
    return schema_of_variant(value).startswith("OBJECT")


def string_value(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def integer_value(value: Column) -> Column:
    """Return the value of an integer variant, or null for any other type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def number_text(value: Column) -> Column:
    """Return the original text of a numeric variant, 1 or 0 for a boolean, or null for any other type."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "BOOLEAN", value.cast("int").cast("string"))
        .when(
            (variant_type == "BIGINT") | variant_type.startswith("DECIMAL"),
            value.cast("string"),
        )
        .when(
            try_variant_get(value, '$["#number"]', "boolean"),
            try_variant_get(value, "$.value", "string"),
        )
    )


def get_text_at_path(value: Column, path: str = "$") -> Column:
    """Return the string at a variant path, serializing other types to JSON. Missing and null values return null."""
    extracted = try_variant_get(value, path, "variant")
    return coalesce(
        string_value(extracted),
        when(~is_variant_null(extracted), to_json_text(extracted)),
    )


def list_items(value: Column) -> Column:
    """Return the elements of an array variant, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def normalize_value(value: Column) -> Column:
    """Normalize any variant to a string, returning null if the input is null or the result is empty.

    Strings are unchanged, and numbers and booleans become their JSON text. Objects resolve to the first field present
    among ``name``, ``value`` and ``id``, even if it is null, or to compact JSON if none is present. Arrays become
    their non-null elements joined by commas. These rules apply recursively.
    """

    def join_labels(labels: Column) -> Column:
        # Fast path: nearly all values are scalars, labelled objects or flat arrays of these, and resolve in one level.
        # Any remaining object or array is serialized as JSON, so its opening bracket identifies it.
        has_nested = exists(
            labels, lambda label: label.startswith("{") | label.startswith("[")
        )
        leaves = transform(_flatten_leaves(value), lambda leaf: get_text_at_path(leaf))
        return array_join(when(has_nested, leaves).otherwise(labels), LIST_SEPARATOR)

    items = coalesce(list_items(value), array(value))
    top_level_labels = transform(
        items, lambda item: coalesce(_label_member(item), item).cast("string")
    )
    return _evaluate_once(_evaluate_once(top_level_labels, join_labels), empty_to_null)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), func)[0]


def _wrap_with_sentinel(body: Column, sentinel: Column) -> Column:
    return concat(
        lit('{"body":'), body, lit(',"seal":'), sentinel.cast("string"), lit("}")
    )


def _label_member(value: Column) -> Column:
    return coalesce(
        *(try_variant_get(value, f"$.{name}", "variant") for name in LABEL_MEMBERS)
    )


def _nesting_levels(value: Column, brackets: str) -> Column:
    """Return an array with one element per nesting level of ``brackets``. Folding over it emulates recursion."""

    def update_depth(acc: Column, token: Column) -> Column:
        depth = acc[0] + when(token == brackets[0], 1).when(
            token == brackets[1], -1
        ).otherwise(0)
        return array(depth, greatest(depth, acc[1]))

    tokens = regexp_extract_all(
        to_json(value), lit(f"{_STRING_PATTERN}|([{re.escape(brackets)}])"), 1
    )
    return array_repeat(lit(0), aggregate(tokens, lit([0, 0]), update_depth)[1])


def _unwrap_labels(value: Column) -> Column:
    """Unwrap nested label fields until reaching a value that has none."""
    return aggregate(
        _nesting_levels(value, "{}"),
        value,
        lambda acc, _: coalesce(_label_member(acc), acc),
    )


def _flatten_leaves(value: Column) -> Column:
    """Flatten a value to its scalars and unlabelled objects, in order. An array with none becomes an empty string."""
    empty_placeholder = array(lit("").cast("variant"))

    def expand_array(item: Column) -> Column:
        items = F.filter(
            transform(list_items(item), _unwrap_labels),
            lambda element: ~is_variant_null(element),
        )
        return (
            when(list_items(item).isNull(), array(item))
            .when(size(items) > 0, items)
            .otherwise(empty_placeholder)
        )

    return aggregate(
        _nesting_levels(value, "[]"),
        array(_unwrap_labels(value)),
        lambda acc, _: flatten(transform(acc, expand_array)),
    )
