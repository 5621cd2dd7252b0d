from pyspark.sql import functions as F

from tests.samples import get_physical_plan
from weirhouse.operators.documents import is_json_container, is_json_object, with_json

# Synthetic, intentionally malformed JSON.
MALFORMED_JSON = [
    None,
    "",
    "restarting",
    '{"a":1',
    '{"a":1,"list":[1,2',
    '{"a":1}}',
    '{"a":1} trailing',
    '{"a":1}{"a":2}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,"unknown":tru}',
    '{"a":1,"unknown":"line\nbreak"}',
    "[1,2",
    '{"a":1},"x":2',
    '{"a":1},"":{"a":2}',
    '{"a":1},"x":null}}',
    '{"a":1}},"x":{"":{"a":2}',
    '{"a":"mistyped"},"x":2',
    '[1],"x":[2]',
]
SCHEMA = "struct<a:bigint,list:array<double>,z:string>"


def texts(table, values):
    return table([[value] for value in values], "text string")


def parse_json_values(table, values):
    return dict(
        with_json(texts(table, values), "value", F.col("text"), SCHEMA).collect()
    )


def test_malformed_and_non_object_json_parses_to_null(table):
    values = [*MALFORMED_JSON, "[]", '[{"a":1}]', "null", "1", '"text"']
    assert parse_json_values(table, values) == dict.fromkeys(values)


def test_type_mismatch_does_not_affect_other_fields(table):
    cases = {
        "{}": (None, None, None),
        '\n {"a": 1, "new": {"x": []}}\n': (1, None, None),
        '{"a":"many","list":[1,{},3],"z":"kept"}': (None, [1.0, None, 3.0], "kept"),
        '{"a":99999999999999999999,"list":7,"z":"kept"}': (None, None, "kept"),
        '{"a":12.7,"list":[true,"1",[2],4.5]}': (None, [None, None, None, 4.5], None),
        '{"a":true,"z":"kept"}': (None, None, "kept"),
        '{"a":"12","z":12}': (None, None, "12"),
        '{"a":[1],"x":1,"x":2,"z":"first","z":"last"}': (None, None, "last"),
    }
    assert parse_json_values(table, cases) == cases


def test_nested_type_mismatches_in_arrays_parse_to_null(table):
    text = '[7,{"id":1,"x":0,"x":0,"at":{"point":[1,"a"]}},{"id":1.5,"at":3},null]'
    schema = "array<struct<id:bigint,at:struct<point:array<double>>>>"
    (row,) = with_json(texts(table, [text]), "value", F.col("text"), schema).collect()
    assert row.value == [None, (1, ([1.0, None],)), (None, None), None]


def test_detects_valid_json_objects_and_containers(table):
    cases = {
        " {}": (True, True),
        '\n[1, {"a": null}]': (False, True),
        **dict.fromkeys([*MALFORMED_JSON, "1", "null", '"{}"'], (False, False)),
    }
    flags = F.struct(is_json_object(F.col("text")), is_json_container(F.col("text")))
    assert dict(texts(table, cases).select("text", flags).collect()) == cases


def test_filters_do_not_duplicate_json_parsing(spark):
    parsed_df = with_json(spark.range(3), "value", F.col("id").cast("string"), SCHEMA)
    filtered_df = parsed_df.filter("value.a > 0 AND value.z IS NOT NULL").select(
        "value.a", "value.z"
    )
    assert get_physical_plan(filtered_df).count("from_json(") == get_physical_plan(
        parsed_df
    ).count("from_json(")
