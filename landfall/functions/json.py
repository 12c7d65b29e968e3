"""Strict, lossless parsing of JSON strings whose schema is not known in advance.

Spark's JSON functions are lenient in ways that hide errors in landed data: they ignore content after the
first value, cannot distinguish `"42"` from `42`, and reformat numbers and nested JSON. The expressions here
avoid those problems. They use two representations:

* a **raw** value is JSON exactly as it was written, quotes included;
* a value **as text** is a string's unquoted content, or minified JSON for any other type.
  JSON null and missing fields are null.

Input that is not exactly one complete JSON object has no fields. For duplicate keys, either value may be used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import (
    ColumnOrName,
    bind_sql_expr,
    quoted,
    to_sql_literal,
    to_column,
)

_END_SENTINEL = "__end_of_document__"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

# Regexes for extracting values from JSON that Spark's parser has already validated.
_STRING = r'"(?:[^"\\]+|\\.)*+"'
_SCALAR = r'[^\s"\[\]{},:]++'


def _build_container_pattern(depth: int) -> str:
    inner = f"|{_build_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]+{inner})*+[\]}}]'


# More deeply nested values do not match and fall back to bracket counting.
_CONTAINER = _build_container_pattern(depth=8)
_VALUE = f"{_STRING}|{_SCALAR}|{_CONTAINER}"


def parse_object(document: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """Parse JSON into a struct of `fields` (name to Spark type); null unless it is one complete, conforming object."""
    schema_fields = {**fields, _END_SENTINEL: "string", "__fault__": "string"}
    schema = to_sql_literal(
        ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in schema_fields.items()
        )
    )
    parsed = f"from_json({_append_sentinel_sql('it')}, {schema}, map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '__fault__'))"
    return bind_sql_expr(
        document,
        f"get(filter(array({parsed}), o -> o.__fault__ IS NULL AND o.{_END_SENTINEL} IS NOT NULL), 0)",
    )


def is_object(document: ColumnOrName) -> Column:
    """Check whether the string is exactly one strictly valid JSON object. Never null."""
    return parse_object(document, {}).isNotNull()


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain `withColumn`, the optimizer inlines the expression into every filter that references the column.
    A generator acts as an optimization barrier and prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json_fields(
    df: DataFrame, document: str, names: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Add the named fields of a JSON column as text, and optionally a `flag` column for `is_object`."""
    columns = {name: f"it.{quoted(name)}" for name in names}
    if flag:
        columns[flag] = "it IS NOT NULL"
    parsed = parse_object(document, dict.fromkeys(names, "string"))
    return with_struct_fields(
        df,
        bind_sql_expr(
            parsed,
            restore_raw_values_sql(columns, document, {name: name for name in names}),
        ),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row like `with_column_evaluated_once`."""
    return df.select("*", F.inline(F.array(struct)))


def restore_raw_values_sql(
    members: Mapping[str, str], document: str, json_fields: Mapping[str, str]
) -> str:
    """Build SQL for a struct of `members`, restoring the original formatting of values parsed from the document.

    `json_fields` maps the members to restore to their source fields. The parser may reformat values, such as
    `1.50` to `1.5`. The document is rescanned only if a parsed value looks like nested JSON, a decimal or zero.
    """
    exprs = dict(members)
    for member, field in json_fields.items():
        exprs[member] = (
            f"ifnull({_minify_sql(_non_string_value_sql('items', field))}, {members[member]})"
        )
    struct = f"named_struct({', '.join(f'{to_sql_literal(name)}, {sql}' for name, sql in exprs.items())})"
    if not json_fields:
        return struct
    needs_rescan = f"exists(array({', '.join(members[member] for member in json_fields)}), text -> {may_be_reformatted_sql('text')})"
    return f"transform(array(IF({needs_rescan}, {_split_items_sql(quoted(document))}, NULL)), items -> {struct})[0]"


def may_be_reformatted_sql(parsed: str) -> str:
    """Build a SQL predicate that checks whether the parser may have reformatted a value."""
    looks_numeric = f"""{parsed} < ':' AND NOT contains({parsed}, ':') AND {parsed} RLIKE '^0$|[."]'"""
    return f"startswith({parsed}, '[') OR startswith({parsed}, '{{') OR {looks_numeric}"


def extract_array_field(document: str, name: str, length_col: str) -> Column:
    """Extract the raw elements of an array field from a valid object. `length_col` holds the parsed array's length."""
    pattern = rf"(?:{_build_field_prefix_pattern(name)}\[|\G\s*+,)\s*+({_VALUE})"
    array_sql = f"transform(array({_split_items_sql(quoted(document))}), items -> {_non_string_value_sql('items', name)})"
    fallback_sql = (
        f"transform({array_sql}, elements -> {_split_items_sql('elements')})[0]"
    )
    return bind_sql_expr(
        F.regexp_extract_all(document, F.lit(pattern)),
        f"IF(size(it) = {quoted(length_col)}, it, {fallback_sql})",
    )


def split_namespace(document: str, namespace: str) -> Column:
    """Split the fields named `<namespace>` or `<namespace>.*` out of a valid object.

    Returns a struct of `rest`, the remaining object, and `taken`, a map of the extracted raw values (null if none).
    """
    document_sql = quoted(document)
    key_prefix = f'"{namespace}'
    fields = "transform(sequence(0, size(items) - 2, 2), i -> named_struct('key', items[i], 'raw', items[i + 1]))"
    in_namespace = f"""(f.key = {to_sql_literal(key_prefix + '"')} OR startswith(f.key, {to_sql_literal(key_prefix + ".")}))"""
    remaining = f"array_join(transform(filter(fields, f -> NOT {in_namespace}), f -> f.key || ':' || f.raw), ',')"
    extracted = f"transform(filter(fields, f -> {in_namespace}), f -> struct({_unquote_string_sql('f.key')} AS name, f.raw))"
    deduped = "filter(taken, (f, i) -> array_position(taken.name, f.name) = i + 1)"
    map_sql = f"transform(array({extracted}), taken -> IF(size(taken) > 0, map_from_entries({deduped}), NULL))[0]"
    split_sql = f"""transform(
        transform(array({_split_items_sql(document_sql)}), items -> {fields}),
        fields -> named_struct('rest', '{{' || {remaining} || '}}', 'taken', {map_sql}))[0]"""
    passthrough_sql = f"named_struct('rest', {document_sql}, 'taken', cast(NULL AS map<string, string>))"
    return F.expr(
        f"IF(contains({document_sql}, {to_sql_literal(key_prefix)}), {split_sql}, {passthrough_sql})"
    )


def suffix_fields(document: ColumnOrName, names: Sequence[str], suffix: str) -> Column:
    """Append a suffix to the given field names in a valid object to avoid collisions with new fields."""
    key_pattern = f'"(?:{"|".join(map(re.escape, names))})'
    value_pattern = rf"\s*+:\s*+(?:{_VALUE})\s*+,\s*+"
    prefix_pattern = rf'\G((?:\A\s*+\{{\s*+|{value_pattern})(?:(?!{key_pattern}"){_STRING}{value_pattern})*+{key_pattern})"'
    contains_key = " OR ".join(
        f"""contains(it, {to_sql_literal(f'"{name}"')})""" for name in names
    )
    return bind_sql_expr(
        document,
        f"""IF({contains_key}, regexp_replace(it, {to_sql_literal(prefix_pattern)}, '$1{suffix}"'), it)""",
    )


def append_fields(document: ColumnOrName, extra_fields: Column) -> Column:
    """Append the fields of a minified, non-empty object to a valid object. Appended keys take precedence."""
    trailing_whitespace = "substring_index(it.own, '}', -1)"
    unclosed = f"string(substring(binary(it.own), 1, octet_length(it.own) - octet_length({trailing_whitespace}) - 1))"
    return bind_sql_expr(
        F.struct(to_column(document).alias("own"), extra_fields.alias("more")),
        f"""concat({unclosed}, IF(contains(it.own, '"'), ',', ''), substring(it.more, 2), {trailing_whitespace})""",
    )


def count_field_types(
    df: DataFrame, document: str, group_keys: Sequence[str]
) -> DataFrame:
    """Count rows (`n_rows`) by `group_keys`, `field_name`, `json_type` and `is_empty`, which flags empty strings.

    Rows with a null `field_name` count whole documents, with type `object` for valid objects and null otherwise.
    """
    # Adding a space after every quote is harmless between tokens, but gives each string a leading space. This
    # distinguishes JSON strings from other types after the parser has converted all values to strings.
    padded = f"""replace({_append_sentinel_sql("it")}, '"', '" ')"""
    parsed = bind_sql_expr(
        document,
        f"from_json({padded}, 'map<string,string>', map({_STRICT_JSON_OPTIONS}))",
    )
    fields = bind_sql_expr(
        parsed,
        f"""CASE WHEN NOT try_element_at(map_keys(it), -1) <=> ' {_END_SENTINEL}' THEN NULL
            WHEN size(array_distinct(map_keys(it))) = size(it) THEN it
            ELSE map_from_entries(transform(array_distinct(map_keys(it)), key -> struct(key, it[key]))) END""",
    )
    # Map each value to a short placeholder of the same type, so the remaining work runs once per group.
    placeholder = """CASE WHEN value = ' ' THEN '""' WHEN startswith(value, ' ') THEN '"text"'
        WHEN value IS NULL THEN IF(key IS NULL, NULL, 'null') WHEN value IN ('true', 'false') THEN 'true'
        WHEN startswith(value, '{') THEN '{}' WHEN startswith(value, '[') THEN '[]'
        WHEN contains(value, '.') OR contains(value, 'Infinity') THEN '0.5' ELSE '1' END"""
    return (
        df.select(*group_keys, F.explode_outer(fields))
        .groupBy(*group_keys, "key", F.expr(placeholder).alias("raw"))
        .count()
        .select(
            *group_keys,
            F.expr(
                f"""nullif(replace(substring(key, 2), '" ', '"'), '{_END_SENTINEL}')"""
            ).alias("field_name"),
            json_type("raw").alias("json_type"),
            F.col("raw").eqNullSafe('""').alias("is_empty"),
            F.col("count").alias("n_rows"),
        )
    )


def extract_raw_fields(document: ColumnOrName) -> Column:
    """Return a map of top-level field names to raw values; null unless the input is one complete object."""
    names = f"transform(filter(it, (item, i) -> i % 2 = 0), key -> {_unquote_string_sql('key')})"
    last_value = "element_at(it, 1 - 2 * int(array_position(reverse(names), name)))"
    map_sql = f"""transform(array({names}), names -> IF(
        size(array_distinct(names)) = size(names),
        map_from_arrays(names, filter(it, (item, i) -> i % 2 = 1)),
        map_from_entries(transform(array_distinct(names), name -> struct(name, {last_value})))))[0]"""
    return F.when(
        is_object(document),
        bind_sql_expr(bind_sql_expr(document, _split_items_sql("it")), map_sql),
    )


def extract_raw_elements(raw: ColumnOrName) -> Column:
    """Return the raw elements of a raw array in order, or null for any other value."""
    return bind_sql_expr(
        raw, f"IF(startswith(it, '['), {_split_items_sql('it')}, NULL)"
    )


def raw_to_text(raw: ColumnOrName) -> Column:
    return bind_sql_expr(
        raw,
        f"""IF(startswith(it, '"'), {_unquote_string_sql("it")}, IF(it = 'null', NULL, {_minify_sql("it")}))""",
    )


def json_type(raw: ColumnOrName) -> Column:
    """Return the type of a raw value: string, integer, fraction, boolean, object, array or null."""
    return bind_sql_expr(
        raw,
        """CASE WHEN startswith(it, '"') THEN 'string' WHEN startswith(it, '{') THEN 'object'
           WHEN startswith(it, '[') THEN 'array' WHEN it IN ('true', 'false') THEN 'boolean' WHEN it = 'null' THEN it
           WHEN it RLIKE '[.eE]' THEN 'fraction' WHEN it IS NOT NULL THEN 'integer' END""",
    )


# The helpers below take and return SQL expression strings.


def _append_sentinel_sql(document: str) -> str:
    """Insert a sentinel field before the final brace; null if the document does not end with one.

    The parser finds the sentinel at the top level only if the final brace closes the first object.
    """
    trimmed = (
        f"IF(endswith({document}, '}}'), {document}, btrim({document}, ' \\t\\r\\n'))"
    )
    unclosed = f"string(substring(binary({trimmed}), 1, octet_length({trimmed}) - 1))"
    comma = f"""IF(contains({document}, '"'), ',', '')"""
    return f"""IF(endswith({trimmed}, '}}'), concat({unclosed}, {comma}, '"{_END_SENTINEL}":{{}}}}'), NULL)"""


def _unquote_string_sql(raw: str) -> str:
    return f"""IF(contains({raw}, '\\\\'), get_json_object({raw}, '$'), substring({raw}, 2, length({raw}) - 2))"""


def _minify_sql(raw: str) -> str:
    string_or_whitespace = to_sql_literal(rf"({_STRING})|\s+")
    return f"regexp_replace({raw}, {string_or_whitespace}, '$1')"


def _non_string_value_sql(items: str, name: str) -> str:
    """Get a field's last raw value from `_split_items_sql` output; null if it is a string or JSON null."""
    is_value = f"i % 2 = 1 AND {_unquote_string_sql(f'{items}[i - 1]')} = {to_sql_literal(name)}"
    last_value = f"slice(filter({items}, (item, i) -> {is_value}), -1, 1)"
    return f"""get(filter({last_value}, raw -> raw != 'null' AND NOT startswith(raw, '"')), 0)"""


def _build_field_prefix_pattern(name: str) -> str:
    """Build a regex that matches from the start of an object up to the value of a top-level field."""
    key = re.escape(f'"{name}"')
    return rf"\A\s*+\{{(?:\s*+(?!{key}){_STRING}\s*+:\s*+(?:{_VALUE})\s*+,)*+\s*+{key}\s*+:\s*+"


def _split_items_sql(container: str) -> str:
    """Split a valid array into raw elements, or a valid object into alternating raw keys and values.

    A single regex extracts all items within its nesting limit. A deeper item yields an empty match, which
    triggers a fallback to bracket counting. The fallback is slower but supports any depth.
    """
    item_pattern = to_sql_literal(rf"\G\s*+[\[{{,:]\s*+({_VALUE}|(?=[\[{{]))")
    token_pattern = to_sql_literal(rf"{_STRING}|{_SCALAR}|\S")
    fallback_sql = f"""aggregate(
        regexp_extract_all({container}, {token_pattern}, 0),
        named_struct('depth', 0, 'text', ''),
        (seen, token) -> named_struct(
            'depth', seen.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
            'text', seen.text || IF(seen.depth = 1 AND token IN (',', ':'), '\\n', token)),
        seen -> split(substring(seen.text, 2, length(seen.text) - 2), '\\n'))"""
    fast_path_sql = f"regexp_extract_all({container}, {item_pattern})"
    return f"transform(array({fast_path_sql}), found -> IF(array_contains(found, ''), {fallback_sql}, found))[0]"
