"""Schema inference for JSON records and schema drift reconciliation across batches.

Conversions are lossless. Mixed types fall back to strings, where a value that parses as a JSON number, boolean,
array or object originally had that type. Records that break this rule or do not match the schema also keep their raw JSON.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.functions.json import (
    restore_raw_values_sql,
    json_type,
    extract_raw_fields,
    with_struct_fields,
)
from landfall.functions.text import (
    bind_sql_expr,
    cast_if_matches,
    quoted,
    to_sql_literal,
)
from landfall.functions.times import parse_time

# Column metadata key for the original JSON field name, since the column may have been renamed.
JSON_FIELD = "json_field"
# Column that holds the raw JSON when the typed columns cannot reproduce all of a record's values.
RAW_RECORD = "raw_record"
# Suffix for a field name that collides with a column from outside the record.
FIELD_SUFFIX = "__field"

_GENERATED_NAME = re.compile(rf"({FIELD_SUFFIX}|__[0-9a-f]{{6}})\Z")
# Overrides Spark's default corrupt record column name, in case a record has a field with that name.
_CORRUPT_RECORD_COLUMN = "__not_a_field__"
_READER_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
# Schema inference treats "" as null and drops {}, so both are given placeholders first.
_TEXT_FILLING = "__empty_text__"
_OBJECT_FILLING = "__empty_object__"
_DIGITS = r"-?\d+(?:\.\d+)?"
_NUMBER = rf"{_DIGITS}(?:[eE][-+]?\d+)?"
# Matches a string that looks like another JSON type, or a number that may not fit in a double.
_AMBIGUOUS_VALUE = rf'[:\[,]\s*+(?:"(?:[\[{{]|(?:true|false|{_NUMBER})")|-?[\d.]{{16}}|-?[\d.]++[eE][-+]?\d{{3}})'


def column_name(field: str, reserved_names: Collection[str] = ()) -> str:
    """Return the column name for a JSON field, independent of the other fields in the batch.

    Spark names are case-insensitive, so a name with uppercase letters gets a checksum suffix, as in `Region__08cef4`.
    """
    if field in reserved_names:
        return field + FIELD_SUFFIX
    if field and field == field.lower() and not _GENERATED_NAME.search(field):
        return field
    return f"{field}__{zlib.crc32(field.encode(errors='replace')) >> 8:06x}"


def infer_schema(df: DataFrame, json_col: str) -> StructType:
    """Infer a schema for all objects in a JSON string column, in one parallel pass of Spark's JSON reader.

    PySpark's reader only takes files, so this calls the Scala overload that takes a dataset of strings.
    It uses a case-sensitive session to avoid merging keys that differ only in case.
    """
    with_placeholders = F.replace(
        quoted(json_col), F.lit('""'), F.lit(f'"{_TEXT_FILLING}"')
    )
    # The placeholder is unquoted so the JSON stays valid when the braces are inside a string.
    with_placeholders = F.regexp_replace(
        with_placeholders, r"\{\s*+(?=\})", f"$0{_OBJECT_FILLING}:0"
    )
    jvm_sql = df.sparkSession._jvm.org.apache.spark.sql
    original_session = df.sparkSession._jsparkSession
    encoder = jvm_sql.Encoders.STRING()
    session = original_session.newSession()
    session.conf().set("spark.sql.caseSensitive", "true")
    json_dataset = session.createDataset(
        getattr(df.select(with_placeholders)._jdf, "as")(encoder).rdd(), encoder
    )
    jvm_sql.SparkSession.setActiveSession(session)
    try:
        inferred = (
            session.read()
            .options(_READER_OPTIONS | {"allowUnquotedFieldNames": "true"})
            .json(json_dataset)
            .schema()
        )
    finally:
        jvm_sql.SparkSession.setActiveSession(original_session)
    # Widening merges the duplicate fields produced by a repeated JSON key.
    return _clean_inferred_type(
        widest_type([StructType.fromJson(json.loads(inferred.json()))])
    )


def infer_records(
    df: DataFrame,
    json_col: str,
    declared: Mapping[str, str] | None = None,
    schema: StructType | None = None,
    reserved: Collection[str] = (),
) -> DataFrame:
    """Parse a column of valid JSON objects and add one typed column per field, preserving nesting.

    The schema is inferred from all rows unless given. `declared` fields always get a column of the specified
    type, so readers can rely on them in every batch. Columns are named by `column_name`, avoiding collisions
    with existing and `reserved` columns. The last column is `raw_record`.
    """
    declared = {name: DataType.fromDDL(ddl) for name, ddl in (declared or {}).items()}
    record_schema = infer_schema(df, json_col) if schema is None else schema
    field_types = declared | {
        field.name: field.dataType
        for field in record_schema
        if field.name not in declared
    }
    json_schema = StructType(
        [StructField(name, dtype) for name, dtype in field_types.items()]
    ).add(_CORRUPT_RECORD_COLUMN, "string")
    # Field names come from the data, so use positional aliases in SQL and restore the names at the end.
    fields = {f"_field{i}": name for i, name in enumerate(field_types)}
    aliased_schema = StructType(
        [
            StructField(alias, _with_column_names(field_types[name]))
            for alias, name in fields.items()
        ]
    )
    parsed = F.from_json(quoted(json_col), json_schema, _READER_OPTIONS).cast(
        aliased_schema.add(_CORRUPT_RECORD_COLUMN, "string")
    )

    json_sql = quoted(json_col)
    field_exprs = {alias: f"it.{alias}" for alias in fields}
    field_exprs[_CORRUPT_RECORD_COLUMN] = (
        f"IF(it.{_CORRUPT_RECORD_COLUMN} IS NOT NULL OR {json_sql} RLIKE {to_sql_literal(_AMBIGUOUS_VALUE)}, {json_sql}, NULL)"
    )
    string_fields = {
        alias: name
        for alias, name in fields.items()
        if declared.get(name) == StringType()
    }
    reserved_names = {RAW_RECORD, *reserved, *map(str.lower, df.columns)}
    return with_struct_fields(
        df,
        bind_sql_expr(
            parsed, restore_raw_values_sql(field_exprs, json_col, string_fields)
        ),
    ).select(
        df["*"],
        *(
            F.col(alias).alias(
                column_name(name, reserved_names), metadata={JSON_FIELD: name}
            )
            for alias, name in fields.items()
        ),
        F.col(_CORRUPT_RECORD_COLUMN).alias(RAW_RECORD),
    )


def find_column(df: DataFrame, field: str) -> StructField | None:
    """Look up a column by exact name, falling back to its original JSON field name."""
    by_field = {column.metadata.get(JSON_FIELD): column for column in df.schema}
    return df.schema[field] if field in df.columns else by_field.get(field)


def array_length(df: DataFrame, field: str) -> Column:
    """Return the length of an inferred field's array values, even if mixed types widened the column to string."""
    column = find_column(df, field)
    if column and isinstance(column.dataType, ArrayType):
        return F.array_size(quoted(column.name))
    if column and column.dataType == StringType():
        return F.when(~_was_string(df, field), F.json_array_length(quoted(column.name)))
    return F.lit(None).cast("int")


def widest_type(dtypes: Sequence[DataType]) -> DataType:
    """Return a common supertype by merging structs, widening numeric types or falling back to string."""
    if all(isinstance(dtype, StructType) for dtype in dtypes):
        types_by_field: dict[str, list[DataType]] = {}
        for field in chain.from_iterable(dtypes):
            types_by_field.setdefault(field.name, []).append(field.dataType)
        return StructType(
            [
                StructField(name, widest_type(field_types))
                for name, field_types in types_by_field.items()
            ]
        )
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        return ArrayType(widest_type([dtype.elementType for dtype in dtypes]))
    if len(set(dtypes)) == 1:
        return dtypes[0]
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    if all(
        isinstance(dtype, IntegralType) or getattr(dtype, "scale", None) == 0
        for dtype in dtypes
    ):
        return DecimalType(38, 0)
    if all(isinstance(dtype, NumericType) for dtype in dtypes):
        return DoubleType()
    return StringType()


def union_slices(*slices: DataFrame) -> DataFrame:
    """Union DataFrames with different columns and conflicting types, keeping every row and column."""
    merged_schema = widest_type([df.schema for df in slices])
    target_schema = _with_distinct_names(merged_schema)
    metadata = {
        field.name: field.metadata
        for df in slices
        for field in df.schema
        if field.metadata
    }

    def align_schema(df: DataFrame) -> DataFrame:
        source_types = {field.name: field.dataType for field in df.schema}
        return df.select(
            *(
                _convert(
                    F.col(quoted(field.name)),
                    source_types.get(field.name),
                    field.dataType,
                )
                .cast(renamed.dataType)
                .alias(renamed.name, metadata=metadata.get(field.name, {}))
                for field, renamed in zip(merged_schema, target_schema)
            )
        )

    return reduce(DataFrame.union, map(align_schema, slices))


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast drifted columns to a strict schema. Missing columns and values that fail to cast become null.

    A string casts to a number only if it is plain digits, with an optional minus sign and fraction. The `misfits`
    array lists the columns that failed to cast in each row, so the row can be quarantined.
    """
    values, cast_failures = [], []
    for field in StructType.fromDDL(schema):
        column = find_column(df, field.name)
        if column is None:
            value = F.lit(None).cast(field.dataType)
        elif column.dataType == field.dataType:
            value = F.col(quoted(column.name))
        else:
            text = _convert(F.col(quoted(column.name)), column.dataType, StringType())
            value = _cast_from_text(text, field.dataType, _was_string(df, field.name))
            cast_failures.append(F.when(text.isNotNull() & value.isNull(), field.name))
        values.append(value.alias(field.name))
    return df.select(
        *values,
        F.array_compact(F.array(*cast_failures)).cast("array<string>").alias("misfits"),
    )


def _was_string(df: DataFrame, field: str) -> Column:
    """Check whether a value that looks like another JSON type was a string in the raw record."""
    if RAW_RECORD not in df.columns:
        return F.lit(False)
    return F.col(RAW_RECORD).isNotNull() & json_type(
        extract_raw_fields(RAW_RECORD)[field]
    ).eqNullSafe("string")


def _cast_from_text(text: Column, dtype: DataType, was_string: Column) -> Column:
    if isinstance(dtype, StructType | ArrayType | MapType):
        return F.try_variant_get(F.try_parse_json(text), "$", dtype.simpleString())
    if isinstance(dtype, NumericType):
        plain_number, any_number = (
            cast_if_matches(text, pattern, dtype.simpleString())
            for pattern in (_DIGITS, _NUMBER)
        )
        return F.coalesce(
            plain_number, F.when(any_number.isNotNull() & ~was_string, any_number)
        )
    if isinstance(dtype, BooleanType):
        return cast_if_matches(text, "true|false", "boolean")
    return (
        parse_time(text) if isinstance(dtype, TimestampType) else text.try_cast(dtype)
    )


def _convert(value: Column, source: DataType | None, target: DataType) -> Column:
    """Convert a value to the `target` type chosen by `widest_type`. `source` is None for a missing field."""
    if source is None:
        return F.lit(None).cast(target)
    if source == target:
        return value
    if isinstance(target, StructType):
        # Access fields by disambiguated names, since Spark resolves names case-insensitively.
        renamed_type = _with_distinct_names(source, nested=False)
        source_fields = {
            field.name: (value.cast(renamed_type)[name], field.dataType)
            for field, name in zip(source, renamed_type.names)
        }
        converted_fields = [
            _convert(
                *source_fields.get(field.name, (value, None)), field.dataType
            ).alias(field.name)
            for field in target
        ]
        return F.when(value.isNotNull(), F.struct(*converted_fields))
    if isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda element: _convert(element, source.elementType, target.elementType),
        )
    if isinstance(source, StructType | ArrayType | MapType):
        return F.to_json(value)
    return value.cast(target)


def _clean_inferred_type(dtype: DataType, is_root: bool = True) -> DataType:
    """Remove placeholders from an inferred type. Empty nested structs become strings, as Parquet cannot store them."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_clean_inferred_type(dtype.elementType, False))
    if not isinstance(dtype, StructType):
        return dtype
    cleaned = StructType()
    for field in (field for field in dtype if field.name != _OBJECT_FILLING):
        name = field.name.replace(_TEXT_FILLING, "").replace(f"{_OBJECT_FILLING}:0", "")
        cleaned.add(name, _clean_inferred_type(field.dataType, False))
    return cleaned if cleaned.names or is_root else StringType()


def _with_column_names(dtype: DataType) -> DataType:
    """Return the type with every nested field renamed by `column_name`."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_column_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    return StructType(
        [
            StructField(column_name(field.name), _with_column_names(field.dataType))
            for field in dtype
        ]
    )


def _with_distinct_names(dtype: DataType, nested: bool = True) -> DataType:
    """Disambiguate field names that differ only in case, for schemas created outside this module."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_distinct_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    name_counts = Counter(name.lower() for name in dtype.names)
    renamed = StructType()
    for field in dtype:
        name = (
            column_name(field.name)
            if name_counts[field.name.lower()] > 1
            else field.name
        )
        renamed.add(
            name, _with_distinct_names(field.dataType) if nested else field.dataType
        )
    return renamed
