"""Strict JSON parsing and single evaluation of expensive column expressions."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from chartledger.sources.schemas import Schema, to_ddl, to_struct_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}

# Matches an escaped backslash or either form of escaped quote in a JSON string.
_ESCAPE_PATTERN = r'\\\\|\\"|\\u0022'


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter on it, but does not inline generator output.
    """
    return rows.withColumn(name, explode(array(value)))


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_elements(field.dataType))
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON object whose arrays of objects may contain other types, which Spark's parser mishandles.

    Array elements are read as strings and parsed individually. In a copy of the JSON with escaped quotes
    masked, only an object with keys still contains quotes, so a string cannot be mistaken for an object.
    """

    def parse_nested(value: Column, masked: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            element_type = data_type.elementType
            return zip_with(
                value,
                masked,
                lambda item, masked_item: when(
                    masked_item.contains('"'), _parse_leniently(item, element_type)
                ),
            )
        if data_type == _with_string_elements(data_type):
            return value
        fields = (
            parse_nested(value[name], masked[name], data_type[name].dataType).alias(
                name
            )
            for name in data_type.names
        )
        return struct(*fields)

    relaxed_schema = _with_string_elements(schema)
    if relaxed_schema == schema:
        return from_json(text, schema)
    parsed_versions = (
        array(from_json(source, relaxed_schema))
        for source in (text, regexp_replace(text, _ESCAPE_PATTERN, "x"))
    )
    return zip_with(
        *parsed_versions, lambda value, masked: parse_nested(value, masked, schema)
    )[0]


def with_json_object(
    rows: DataFrame, name: str, text_column: str, fields: Schema
) -> DataFrame:
    """Parse ``text_column`` into a struct of ``fields``, or null unless it is exactly one complete JSON object.

    A value that does not match its declared type becomes null without affecting other values. For duplicate
    keys, the last value is used. Arrays must be declared as arrays of structs.
    """
    # Spark's parsers stop after the first value, so wrap the input in unguessable sentinels to detect trailing text.
    token = secrets.token_hex(16)
    sentinel = f'{{"_seal":"{token}"}}'
    envelope = concat(
        lit(f'{{"items":[{sentinel},'), text_column, lit(f",{sentinel}]}}")
    )

    def parse_envelope(payload_schema: Schema) -> Column:
        item_ddl = to_struct_ddl({**payload_schema, "_seal": "string"})
        return from_json(
            envelope, f"items array<{item_ddl}>, unfit string", _STRICT_JSON_OPTIONS
        )

    def is_valid_envelope(parsed: Column) -> Column:
        first, payload, last = (get(parsed["items"], index) for index in range(3))
        has_sentinels = (
            (size(parsed["items"]) == 3)
            & (first["_seal"] == token)
            & (last["_seal"] == token)
        )
        return parsed["unfit"].isNull() & has_sentinels & payload.isNotNull()

    # The typed parse cannot distinguish a syntax error from a type mismatch, so the few records it rejects
    # get a second, syntax-only check.
    typed_result = col(name)
    lenient_result = _parse_leniently(
        col(text_column), StructType.fromDDL(to_ddl(fields))
    )
    value = when(
        is_valid_envelope(typed_result), typed_result["items"][1].dropFields("_seal")
    )
    value = value.when(
        exists(array(parse_envelope({})), is_valid_envelope), lenient_result
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(rows, name, parse_envelope(fields)), name, value
    )
