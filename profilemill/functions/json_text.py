"""Strict JSON parsing and serialization.

Spark's JSON parsers stop after the first value and ignore the rest of the input. To detect a second
value or trailing garbage, the text is wrapped in an envelope: a two-element array holding the text
followed by a sentinel. The sentinel is second and last only if the text is exactly one JSON value.

The parsers also round-trip fractional numbers through doubles, which loses precision. Such numbers are
quoted and wrapped in tags before parsing, then unwrapped afterwards.

The envelope key, the sentinel and the tags contain a random per-process token, so input data cannot
spoof them. The session must be configured with :func:`profilemill.session.configure`.
"""

import secrets
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from profilemill.schemas import PROFILE, STRING, build_struct

_RANDOM_TOKEN = secrets.token_hex(12)
_FRAME, _MARKER, _OPENING, _CLOSING = (
    f"{name}_{_RANDOM_TOKEN}" for name in ("frame", "end", "number", "digits")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Matches JSON numbers that may not round-trip exactly: all except integers guaranteed to fit in a long.
_LOSSY_NUMBER_PATTERN = r"(?:-?+(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?+\d++)?+|[eE][+-]?+\d++)|-?+[1-9]\d{18,}+|-0)(?=[ \t\r\n]*+[,\]}])"
_LOSSY_NUMBER_PREFILTER = rf"[:,\[][ \t\r\n]*+{_LOSSY_NUMBER_PATTERN}"
_NEXT_LOSSY_NUMBER_PATTERN = rf"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_PATTERN})[\d-][\d.eE+-]*+)*+)({_LOSSY_NUMBER_PATTERN})"""


def parse_variant(text: Column, path: str = "$") -> Column:
    """Parse ``text`` and return the variant at ``path``, or null unless ``text`` is exactly one JSON value."""

    def unwrap_envelope(envelope: Column) -> Column:
        has_sentinel = try_variant_get(envelope, f"$.{_FRAME}[1].{_MARKER}", "boolean")
        is_single_value = (
            has_sentinel & get_variant_field(envelope, f"$.{_FRAME}[2]").isNull()
        )
        return when(
            is_single_value,
            get_variant_field(envelope, path.replace("$", f"$.{_FRAME}[0]", 1)),
        )

    return _evaluate_once(try_parse_json(_wrap_in_envelope(text)), unwrap_envelope)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with ``schema``, returning null unless it is exactly one JSON object.

    Missing keys become null and unknown keys are ignored. String fields accept any value as JSON text,
    with numbers preserved verbatim. For other fields, a type mismatch nulls only that field.
    """
    envelope_schema = build_struct(
        **{_FRAME: ArrayType(build_struct(schema, **{_MARKER: BooleanType()}))},
        flawed=STRING,
    )

    def unwrap_envelope(envelope: Column) -> Column:
        items = envelope[_FRAME]
        value = get(items, 0).dropFields(_MARKER)
        is_single_value = (size(items) == 2) & get(items, 1)[_MARKER]
        # from_json marks both type mismatches and malformed JSON as corrupt. The few corrupt records are
        # parsed again without a schema to distinguish the two cases.
        revalidated = _evaluate_once(
            parse_variant(text),
            lambda document: _nullify_mistyped_fields(value, schema, document, "$"),
        )
        return when(envelope["flawed"].isNotNull(), revalidated).when(
            is_single_value, value
        )

    def parse(has_lossy_numbers: Column) -> Column:
        def strip_number_tags(value: Column) -> Column:
            # When a string field holds nested JSON, the quotes around a tagged number are escaped.
            untagged_json = regexp_replace(
                to_json(value), rf'(?:\\")?{_OPENING}|{_CLOSING}(?:\\")?', ""
            )
            return when(has_lossy_numbers, from_json(untagged_json, schema)).otherwise(
                value
            )

        tagged_json = when(has_lossy_numbers, _tag_lossy_numbers(text)).otherwise(text)
        return _evaluate_once(
            _evaluate_once(
                from_json(
                    _wrap_in_envelope(tagged_json),
                    envelope_schema,
                    _STRICT_JSON_OPTIONS,
                ),
                unwrap_envelope,
            ),
            strip_number_tags,
        )

    return _evaluate_once(text.rlike(_LOSSY_NUMBER_PREFILTER), parse)


def parse_profile(text: Column) -> Column:
    return parse_object(text, PROFILE)


def get_variant_field(document: Column, path: str) -> Column:
    """Return the variant at a JSON path, or SQL null if the path does not exist."""
    return try_variant_get(document, path, "variant")


def get_string_field(document: Column, path: str) -> Column:
    """Return the string at a JSON path, or null if the value is missing or not a string."""
    value = get_variant_field(document, path)
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    variant_type = lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0))
    return (
        when(variant_type.isin("bigint", "decimal", "double"), "number")
        .when(variant_type == "void", "null")
        .otherwise(variant_type)
    )


def first_result(body: Column) -> Column:
    """Return the first element of an API response's ``results`` as a variant, or null if it is missing or JSON null."""
    return _evaluate_once(
        parse_variant(body, "$.results[0]"),
        lambda value: when(~is_variant_null(value), value),
    )


def first_result_text(body: Column) -> Column:
    """Return :func:`first_result` as single-line JSON, with numbers preserved verbatim."""
    tagged_json = when(
        body.rlike(_LOSSY_NUMBER_PREFILTER), _tag_lossy_numbers(body)
    ).otherwise(body)
    result_json = to_json(first_result(tagged_json), {"ignoreNullFields": "false"})
    return replace(replace(result_json, lit(f'"{_OPENING}')), lit(f'{_CLOSING}"'))


def encode_message(value: Column) -> Column:
    """Serialize a struct or variant as single-line UTF-8 JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def null_count(value: Column, data_type: DataType) -> Column:
    """Count the nulls that :func:`encode_message` writes for ``value``. A null struct counts as one."""
    if not isinstance(data_type, StructType):
        return value.isNull().cast("int")
    nested_null_count = reduce(
        add, (null_count(value[field.name], field.dataType) for field in data_type)
    )
    return when(value.isNull(), 1).otherwise(nested_null_count)


def _wrap_in_envelope(text: Column) -> Column:
    return concat(lit(f'{{"{_FRAME}":['), text, lit(f',{{"{_MARKER}":true}}]}}'))


def _tag_lossy_numbers(text: Column) -> Column:
    return regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_OPENING}$2{_CLOSING}"'
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once regardless of how often ``fn`` references it."""
    return transform(array(value), fn)[0]


def _nullify_mistyped_fields(
    value: Column, data_type: DataType, document: Column, path: str
) -> Column:
    """Null out the fields of ``value`` that have the wrong type in ``document``.

    For duplicate keys, ``from_json`` keeps the earlier value when it cannot convert the last one.
    """
    actual_type = schema_of_variant(get_variant_field(document, path))
    if not isinstance(data_type, StructType):
        return when(
            (actual_type == "BIGINT")
            & (try_variant_get(document, path, "bigint") == value),
            value,
        )
    validated_struct = value
    for field in data_type:
        if not isinstance(field.dataType, StringType):
            validated_field = _nullify_mistyped_fields(
                value[field.name], field.dataType, document, f"{path}.{field.name}"
            )
            validated_struct = validated_struct.withField(field.name, validated_field)
    return when(actual_type.startswith("OBJECT"), validated_struct)
