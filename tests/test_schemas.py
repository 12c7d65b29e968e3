import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from landfall.operators.schemas import (
    JSON_FIELD,
    RAW_RECORD,
    array_length,
    column_name,
    conform_schema,
    infer_records,
    union_slices,
)
from landfall.storage import create_small_df, stage
from tests.helpers import NOON, rows


def typed(spark, *records, **options):
    return infer_typed_records(spark, *records, **options).drop(RAW_RECORD)


def infer_typed_records(spark, *records, **options):
    json_rows = [
        (position, record if isinstance(record, str) else json.dumps(record))
        for position, record in enumerate(records)
    ]
    return infer_records(
        create_small_df(spark, json_rows, "place int, text string"), "text", **options
    ).drop("text")


def test_inferred_schema_fits_all_records(spark):
    df = typed(
        spark,
        {
            "late": None,
            "mixed": 1,
            "number": 1,
            "big": 1,
            "nested": {"a": [1]},
            "a.b": True,
        },
        {"late": 3, "mixed": {"x": 1}, "number": 1.5, "big": 10**20, "never": None},
    )
    assert dict(df.dtypes) == {
        "place": "int",
        "a.b": "boolean",
        "big": "decimal(21,0)",
        "late": "bigint",
        "mixed": "string",
        "nested": "struct<a:array<bigint>>",
        "never": "string",
        "number": "double",
    }
    assert rows(df, "place", "mixed", "big") == [
        (0, "1", 1),
        (1, '{"x":1}', Decimal(10**20)),
    ]


def test_fields_with_case_or_column_name_collisions_are_preserved(spark, tmp_path):
    df = typed(
        spark,
        {"c": {"Region": "n"}},
        {"c": {"region": "s"}},
        {"place": "x", "place_2": "y", "C": 1},
    )
    df.write.parquet(str(tmp_path / "typed"))
    written_df = spark.read.parquet(str(tmp_path / "typed"))
    assert {
        field.name: field.metadata.get(JSON_FIELD) for field in written_df.schema
    } == {
        "place": None,
        "C__3dd7ff": "C",
        "c": "c",
        "place__field": "place",
        "place_2": "place_2",
    }
    assert rows(written_df, "place", "c.Region__08cef4", "c.region") == [
        (0, "n", None),
        (1, None, "s"),
        (2, None, None),
    ]


def test_column_names_are_stable_across_batches(spark):
    single_field_df = typed(spark, {"Tag": 1})
    colliding_df = typed(spark, {"Tag": 1, "tag": 2, "TAG": 3, column_name("Tag"): 4})
    assert (
        set(single_field_df.columns) < set(colliding_df.columns)
        and len({name.lower() for name in colliding_df.columns}) == 5
    )


def test_empty_strings_and_objects_are_preserved_by_type_widening(spark):
    df = typed(
        spark,
        {"n": "", "a": [1, "", 3], "f": ["", {"id": "f2"}], "e": [{}], "o": {"a": {}}},
        {"n": 5},
    )
    assert rows(df, "n", "a", "f", "e", "o") == [
        ("", ["1", "", "3"], ["", '{"id":"f2"}'], ["{}"], {"a": "{}"}),
        ("5", None, None, None, None),
    ]


JSON_KEYS = st.sampled_from(["a", "A", "b", "", "x.y", "{}", 'q"', "place"])
JSON_SCALARS = st.sampled_from(
    [
        "",
        "x",
        "42",
        "1.0E7",
        "true",
        "[1]",
        "{",
        "NaN",
        0,
        7,
        2.5,
        2**53 + 1,
        10**40,
        True,
        None,
    ]
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children),
    max_leaves=4,
)


def holds(stored, value, taken=()):
    """Return whether a stored value matches a JSON value, decoding any stored strings that are valid JSON."""
    if isinstance(stored, str):
        try:
            return json.loads(stored, parse_constant=int) == value
        except ValueError:
            return stored == value
    if isinstance(value, dict):
        return stored is not None and all(
            holds(stored[column_name(key, taken)], item) for key, item in value.items()
        )
    if isinstance(value, list):
        return (
            stored is not None
            and len(stored) == len(value)
            and all(map(holds, stored, value))
        )
    return stored == value


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(JSON_KEYS, JSON_VALUES, min_size=2), min_size=2, max_size=4
    )
)
def test_all_values_round_trip_through_storage(spark, records):
    stored_rows = (
        stage(infer_typed_records(spark, *records))
        .toArrow()
        .sort_by("place")
        .to_pylist()
    )
    for row, record in zip(stored_rows, records, strict=True):
        assert (
            json.loads(row[RAW_RECORD]) == record
            if row[RAW_RECORD]
            else holds(row, record, ["place"])
        )


def test_raw_record_is_kept_only_when_parsing_is_lossy_or_ambiguous(spark):
    df = infer_typed_records(
        spark, {"n": 1, "t": "plain"}, {"n": "x"}, {"t": "42"}, declared={"n": "bigint"}
    )
    assert rows(df, "place", RAW_RECORD) == [
        (0, None),
        (1, '{"n": "x"}'),
        (2, '{"t": "42"}'),
    ]


def test_field_names_with_special_characters_are_preserved(spark):
    field_names = ["${system:user.name}", "_field0", "a`b", "it's"]
    assert typed(spark, dict.fromkeys(field_names, 1)).columns == [
        "place",
        *field_names,
    ]


def test_duplicate_json_key_produces_one_column(spark):
    assert rows(typed(spark, '{"a":1,"a":"two"}')) == [(0, "two")]


def test_declared_fields_keep_their_type_and_always_exist(spark):
    df = typed(
        spark,
        '{"id":1.50,"n":"x","kept":1}',
        declared={"id": "string", "n": "bigint", "absent": "string"},
    )
    assert rows(df) == [(0, "1.50", None, None, 1)]


def test_explicit_schema_overrides_inference(spark):
    assert rows(
        typed(spark, {"a": 1, "b": 2}, schema=StructType.fromDDL("b double"))
    ) == [(0, 2.0)]


def test_union_with_conflicting_types_preserves_all_values(spark):
    first_df = typed(
        spark,
        {
            "n": 1,
            "t": {"x": 1},
            "s": {"a": 1, "k": [{"v": 1}]},
            "big": 1,
            "Tag": "upper",
        },
    )
    second_df = typed(
        spark,
        {
            "n": 1.5,
            "t": "text",
            "s": {"A": True, "k": [{"v": "v"}]},
            "big": 10**20,
            "tag": "lower",
        },
    )
    assert [
        json.loads(json_row)
        for json_row in union_slices(first_df, second_df)
        .orderBy("n")
        .toJSON()
        .collect()
    ] == [
        {
            "place": 0,
            "n": 1.0,
            "t": '{"x":1}',
            "s": {"a": 1, "k": [{"v": "1"}]},
            "big": 1,
            "Tag__3bc4f1": "upper",
        },
        {
            "place": 0,
            "n": 1.5,
            "t": "text",
            "s": {"A__d3d99e": True, "k": [{"v": "v"}]},
            "big": 10**20,
            "tag": "lower",
        },
    ]


def test_conform_schema_reports_columns_that_fail_to_cast(spark):
    df = typed(
        spark,
        {"n": "42", "flag": True, "at": "2025-08-24T12:00:00", "box": {"v": "7"}},
        {"n": 42.5, "flag": "yes", "at": "noon", "box": "none"},
        {},
    )
    conformed_df = conform_schema(
        df,
        "place int, n long, flag boolean, at timestamp, box struct<v: int>, absent date",
    )
    assert rows(conformed_df) == [
        (0, 42, True, NOON, {"v": 7}, None, []),
        (1, None, None, None, None, None, ["n", "flag", "at", "box"]),
        (2, None, None, None, None, None, []),
    ]


def test_array_length_handles_any_inferred_type(spark):
    for records, expected in [
        ([[1, 2], None], [2, None]),
        ([[1, 2], "[3]"], [2, None]),
        ([1, 2], [None, None]),
    ]:
        df = infer_typed_records(spark, *({"items": items} for items in records))
        assert rows(df, "place", array_length(df, "items")) == list(enumerate(expected))
