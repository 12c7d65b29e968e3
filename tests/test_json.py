"""Test the JSON expressions against Python's strict parser. The malformed documents are synthetic."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions.json import (
    extract_array_field,
    raw_to_text,
    count_field_types,
    is_object,
    json_type,
    extract_raw_elements,
    extract_raw_fields,
    with_json_fields,
)
from landfall.storage import create_small_df
from tests.helpers import evaluate, get_executed_plan, rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
FIELD_NAMES = ["id", "ID", "a.b", "é😀", "x y", "it's"]

# Values are generated as (type, raw text, compact text), so the expected results need no parser.
texts = st.text(st.sampled_from('ab "\\/{}[],:\n.0é😀'), max_size=6)
json_strings = st.builds(json.dumps, texts, ensure_ascii=st.booleans())
whitespace = st.sampled_from(["", "", " ", "\n\t"])
json_scalars = st.one_of(
    st.tuples(st.just("string"), json_strings),
    st.tuples(
        st.just("integer"), st.sampled_from(["0", "-0", "42", "-7", "1" + "0" * 40])
    ),
    st.tuples(
        st.just("fraction"),
        st.sampled_from(["1.50", "1e3", "-2.5E-7", "0.0", "1e999", "12345678.9"]),
    ),
    st.sampled_from([("boolean", "true"), ("boolean", "false"), ("null", "null")]),
).map(lambda scalar: (*scalar, scalar[1]))


def as_array(items, space):
    raw_text = ",".join(space + item[1] for item in items)
    return "array", f"[{raw_text}{space}]", f"[{','.join(item[2] for item in items)}]"


def as_object(fields, space):
    quoted_fields = {
        json.dumps(name, ensure_ascii=False): value for name, value in fields.items()
    }
    raw_text = ",".join(
        f"{space}{key}{space}:{space}{value[1]}" for key, value in quoted_fields.items()
    )
    return (
        "object",
        f"{{{raw_text}{space}}}",
        f"{{{','.join(f'{key}:{value[2]}' for key, value in quoted_fields.items())}}}",
    )


names = st.one_of(st.sampled_from(FIELD_NAMES), texts)
values = st.recursive(
    json_scalars,
    lambda children: st.builds(as_array, st.lists(children, max_size=3), whitespace)
    | st.builds(as_object, st.dictionaries(names, children, max_size=3), whitespace),
    max_leaves=6,
)
documents = st.lists(
    st.tuples(st.dictionaries(names, values, max_size=5), whitespace),
    min_size=20,
    max_size=40,
)


def get_expected_text(value):
    value_type, raw_text, compact_text = value or ("null", "", "")
    return (
        None
        if value_type == "null"
        else json.loads(raw_text) if value_type == "string" else compact_text
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


@HYPOTHESIS_SETTINGS
@given(documents)
def test_field_extraction_preserves_raw_text(spark, samples):
    raw_documents = [as_object(fields, space)[1] for fields, space in samples]
    field_details = F.transform_values(
        extract_raw_fields("value"),
        lambda _, raw: F.array(raw, json_type(raw), raw_to_text(raw)),
    )
    assert [
        dict(result) for result in evaluate(spark, raw_documents, field_details)
    ] == [
        {
            name: [value[1], value[0], get_expected_text(value)]
            for name, value in fields.items()
        }
        for fields, _ in samples
    ]

    df = create_small_df(
        spark, list(enumerate(raw_documents)), "place int, document string"
    )
    selected_fields = [name for name in FIELD_NAMES if name != "ID"]
    assert rows(with_json_fields(df, "document", selected_fields).drop("document")) == [
        (index, *(get_expected_text(fields.get(name)) for name in selected_fields))
        for index, (fields, _) in enumerate(samples)
    ]

    type_counts = {
        row[:3]: row[3] for row in rows(count_field_types(df, "document", []))
    }
    expected = Counter(
        (name, value[0], value[1] == '""')
        for fields, _ in samples
        for name, value in fields.items()
    )
    assert type_counts == {(None, "object", False): len(samples), **expected}


def test_validation_matches_strict_parser_on_mutated_documents(spark):
    valid_json = '{"a":"x\\n", "b":[1.5,{"c":null}],"d":{}}'
    cases = [
        "",
        " ",
        "{}",
        " { }\n",
        "null",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        valid_json + valid_json,
    ]
    for pos in range(len(valid_json) + 1):
        cases += [
            valid_json[:pos],
            valid_json[pos:],
            valid_json[:pos] + valid_json[pos + 1 :],
            valid_json[:pos] + "\t}",
        ]
        cases += [
            valid_json[:pos] + char + valid_json[pos + skip :]
            for char in '"\\{}[],:0 \tx'
            for skip in (0, 1)
        ]
    expected = [is_json_object(text) for text in cases]
    assert evaluate(spark, [*cases, None], is_object("value")) == [*expected, False]

    df = create_small_df(spark, list(enumerate(cases)), "place int, document string")
    flagged_df = with_json_fields(df, "document", ["a", "b"], flag="is_object")
    assert rows(flagged_df, "place", "is_object") == list(enumerate(expected))
    document_types_df = count_field_types(df, "document", ["place"]).filter(
        "field_name IS NULL"
    )
    assert rows(document_types_df, "place", F.isnotnull("json_type")) == list(
        enumerate(expected)
    )


def test_extraction_has_no_nesting_limit(spark):
    nested_array = "[" * 40 + '"],"' + "]" * 40
    document = f'{{"deep":{nested_array},"data":[{nested_array},{{"n":1}}]}}'
    assert evaluate(
        spark, [document], extract_raw_elements(extract_raw_fields("value")["data"])
    ) == [[nested_array, '{"n":1}']]
    df = create_small_df(spark, [(document, 2)], "document string, length int")
    assert rows(df, extract_array_field("document", "data", "length")) == [
        ([nested_array, '{"n":1}'],)
    ]
    assert rows(with_json_fields(df, "document", ["deep"]), "deep") == [(nested_array,)]


def test_number_formatting_is_preserved_at_any_depth(spark):
    nested_array = "[" * 9 + "1.50" + "]" * 9
    document = (
        f'{{"deep":{nested_array},"after":2.50,"data":[{{"n":1.50}},{nested_array}]}}'
    )
    df = create_small_df(spark, [(document, 2)], "document string, length int")
    assert rows(
        with_json_fields(df, "document", ["deep", "after"]), "deep", "after"
    ) == [(nested_array, "2.50")]
    assert rows(df, extract_array_field("document", "data", "length")) == [
        (['{"n":1.50}', nested_array],)
    ]


def test_duplicate_key_counts_as_one_field(spark):
    document = '{"a":1,"b":2,"a":3}'
    assert dict(evaluate(spark, [document], extract_raw_fields("value"))[0]) == {
        "a": "3",
        "b": "2",
    }
    counts_df = count_field_types(
        create_small_df(spark, [(document,)], "document string"), "document", []
    )
    assert rows(counts_df, "field_name", "n_rows") == [(None, 1), ("a", 1), ("b", 1)]


def test_filtering_on_fields_parses_json_once(spark):
    df = spark.range(3).select(
        F.to_json(F.struct(F.col("id").alias("a"))).alias("document")
    )
    filtered_df = (
        with_json_fields(df, "document", ["a", "b"])
        .filter("a != '' AND b IS NULL")
        .select("a", "b")
    )
    assert get_executed_plan(filtered_df).count("from_json") == 1
