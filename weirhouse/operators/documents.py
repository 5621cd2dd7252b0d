"""Strict JSON parsing: malformed input yields null rather than a partial result.

Spark's parser stops after the first value and may return partial results for malformed input. To
detect this, the input is wrapped as the first entry of an object whose second key is a random
sentinel that the input cannot forge. Parsing exactly those two entries confirms that the input
was one complete value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
_ANY_OBJECT_SCHEMA = f"struct<{_SENTINEL_KEY}:boolean>"


def with_json(df: DataFrame, output_col: str, text: Column, schema: str) -> DataFrame:
    """Parse `text` into `output_col` using a struct or array schema.

    The result is null if the JSON is malformed or has the wrong top-level type. A type mismatch in
    a field or element nulls only that value: `12.7`, `true` and `"12"` are not coerced to integers.
    Only string fields accept any value, as its JSON text. Duplicate keys resolve to the last value.
    """
    wrapper = F.col("_frame")
    # One type mismatch rejects the whole record, so fall back to the slower lenient parser.
    fallback = F.when(
        _is_well_formed(text, "string"), _parse_lenient(text, DataType.fromDDL(schema))
    )
    parsed = F.when(_is_wrapper_intact(wrapper), wrapper[_SENTINEL_KEY][""])
    value = F.when(wrapper["_rejected"].isNull(), parsed).otherwise(fallback)
    return (
        df.withColumn("_frame", _parse_wrapped(text, schema))
        # The generator blocks predicate pushdown, which would reparse the JSON for each filter.
        .withColumn(output_col, F.explode(F.array(value))).drop("_frame")
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is a well-formed JSON object. Never returns null."""
    return text.rlike(r"\A\s*\{") & _is_well_formed(text, _ANY_OBJECT_SCHEMA)


def is_json_container(text: Column) -> Column:
    """Check whether `text` is a well-formed JSON object or array. Never returns null."""
    return text.rlike(r"\A\s*[{\[]") & _is_well_formed(text, "string")


def _is_well_formed(text: Column, schema: str) -> Column:
    return F.exists(F.array(_parse_wrapped(text, schema)), _is_wrapper_intact)


def _parse_wrapped(text: Column, schema: str) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    return F.from_json(
        wrapped,
        f"struct<{_SENTINEL_KEY}:map<string,{schema}>,_rejected:string>",
        _STRICT_JSON_OPTIONS,
    )


def _is_wrapper_intact(frame: Column) -> Column:
    return frame["_rejected"].isNull() & F.map_keys(frame[_SENTINEL_KEY]).eqNullSafe(
        F.lit(["", _SENTINEL_KEY])
    )


def _parse_lenient(text: Column, data_type: DataType) -> Column:
    """Parse well-formed JSON. Spark skips mistyped fields, but arrays need per-element parsing."""
    wrapper_schema = StructType([StructField("value", _with_raw_elements(data_type))])
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda argument so the JSON is parsed once rather than once per field.
    return F.transform(
        F.array(parsed["value"]), lambda value: _parse_elements(value, data_type)
    )[0]


def _with_raw_elements(data_type: DataType) -> DataType:
    """Replace array element types with string or variant so that arrays accept any element."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_raw_elements(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        as_text = isinstance(data_type.elementType, StructType | ArrayType | StringType)
        return ArrayType(StringType() if as_text else VariantType())
    return data_type


def _parse_elements(value: Column, data_type: DataType) -> Column:
    raw_type = _with_raw_elements(data_type)
    if raw_type == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = (
            _parse_elements(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if raw_type.elementType == VariantType():
        value = F.transform(value, lambda element: F.to_json(element))
    return F.transform(
        value, lambda element: _parse_lenient(element, data_type.elementType)
    )
