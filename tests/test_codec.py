"""Tests for timestamps, arrays and maps in JSON serialization and conversion (synthetic data)."""

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, LongType, StructType

from leadline.functions.conversion import FIRST_MS, LAST_MS
from leadline.functions.times import format_utc_timestamp
from leadline.operators.records import convert, decode, encode
from leadline.schemas import DEFAULT_VALUE_KEY, TYPED_REQUEST_SCHEMA
from tests.logs import rows

PAYLOAD_EXPRESSIONS = ("payload", "encode(payload, 'UTF-8')", "parse_json(payload)")
NESTED_SCHEMA = (
    "calls ARRAY<STRUCT<at: TIMESTAMP, tries: TINYINT>>, by_day MAP<STRING, ARRAY<TIMESTAMP_NTZ>>,"
    " `a.b` STRUCT<price: DECIMAL(5, 2), done: BOOLEAN, note: STRING, day: DATE, raw: BINARY>"
)


def create_payloads_df(spark, payloads, payload_expr="payload"):
    df = spark.createDataFrame(list(enumerate(payloads)), "seq INT, payload STRING")
    return df.withColumn("payload", expr(payload_expr))


def round_trip_value(spark, value_expr, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    converted_df = convert(spark.sql(f"SELECT {value_expr} AS value"), schema)
    assert converted_df.schema["value"].dataType.simpleString() == schema.simpleString()
    assert rows(encode(convert(converted_df, schema))) == rows(encode(converted_df))
    return encode(converted_df).first().payload


def test_scheduled_at_accepts_only_epoch_ms_within_years_1_to_9999(spark):
    iso_by_ms = {
        1704067210001: "2024-01-01T00:00:10.001Z",
        -1: "1969-12-31T23:59:59.999Z",
        FIRST_MS: "0001-01-01T00:00:00.000Z",
        LAST_MS: "9999-12-31T23:59:59.999Z",
    }
    invalid = [FIRST_MS - 1, LAST_MS + 1, 2**63 - 1, 2**63, 1.5, '"2024-01-01"', "true"]
    log_df = create_payloads_df(
        spark, [f'{{"scheduledAt":{ms}}}' for ms in (*iso_by_ms, '"-1"', *invalid)]
    )
    decoded_df = decode(log_df, TYPED_REQUEST_SCHEMA).withColumn(
        "text", format_utc_timestamp("value.scheduledAt")
    )
    format_payload = '{{"quotesNumber":0,"deduplicatedNumber":0,"scheduledAt":{},"forwarded":false}}'.format
    assert [
        row[1:] for row in rows(encode(decoded_df), "seq", "status", "text", "payload")
    ] == [
        *(("valid", iso_by_ms[ms], format_payload(ms)) for ms in (*iso_by_ms, -1)),
        *[("bad_number", None, None)] * len(invalid),
    ]


@pytest.mark.parametrize("form", PAYLOAD_EXPRESSIONS)
def test_nested_payloads_round_trip_and_invalid_ones_get_error_status(spark, form):
    canonical = [
        '{"calls":[{"at":1704067210001,"tries":2},null,{}],"by_day":{"x":[-1,null],"y":null}}',
        '{"a.b":{"price":1.50,"done":true,"note":"{[","day":"2024-01-02","raw":"AAE="}}',
        '{"calls":[],"by_day":{"":[1727578800000]},"a.b":{}}',
    ]
    error_cases = {
        '{"calls":[{"tries":128}]}': "bad_number",
        '{"by_day":{"x":[1,"noon"]}}': "bad_number",
        '{"a.b":{"price":"much"}}': "bad_number",
        '{"calls":{}}': "bad_type",
        '{"calls":[7]}': "bad_type",
        '{"by_day":[]}': "bad_type",
        '{"a.b":"text"}': "bad_type",
        '{"a.b":{"done":2}}': "bad_type",
        '{"a.b":{"note":["text"]}}': "bad_type",
        '{"a.b":{"day":"Monday"}}': "bad_type",
        "[]": "not_object",
        None: "null_payload",
    }
    decoded_df = decode(
        create_payloads_df(spark, [*canonical, *error_cases], form),
        StructType.fromDDL(NESTED_SCHEMA),
    )
    assert [
        row[1:] for row in rows(encode(decoded_df), "seq", "status", "payload")
    ] == [
        *(("valid", payload) for payload in canonical),
        *((status, None) for status in error_cases.values()),
    ]


def test_variant_payload_is_not_reparsed(spark, tmp_path, capsys):
    create_payloads_df(spark, ["{}"], "parse_json(payload)").write.parquet(
        f"{tmp_path}/trees"
    )
    decode(spark.read.parquet(f"{tmp_path}/trees"), TYPED_REQUEST_SCHEMA).explain()
    plan = capsys.readouterr().out
    assert (
        "try_variant_get" in plan
        and "parseJson" not in plan
        and "from_json" not in plan
    )


def test_fields_inside_arrays_and_maps_are_matched_by_name(spark):
    person_expr = "named_struct('name', 'Ada', 'extra', 1, 'tel', '7')"
    value_expr = f"struct(array({person_expr}, NULL) AS list, map('k', array({person_expr}), 'no', NULL) AS map)"
    reordered_type = "STRUCT<tel: INT, added: STRING, name: STRING>"
    schema = f"map MAP<STRING, ARRAY<{reordered_type}>>, list ARRAY<{reordered_type}>, absent ARRAY<INT>"
    person_json = '{"tel":7,"name":"Ada"}'
    expected = (
        f'{{"map":{{"k":[{person_json}],"no":null}},"list":[{person_json},null]}}'
    )
    assert round_trip_value(spark, value_expr, schema) == expected


def test_defaults_fill_missing_null_and_invalid_fields_inside_arrays(spark):
    counter_type = StructType().add(
        "count", LongType(), metadata={DEFAULT_VALUE_KEY: 0}
    )
    schema = (
        StructType().add("a", ArrayType(counter_type)).add("b", ArrayType(counter_type))
    )
    counts_expr = "transform(array('5', NULL, 'many'), text -> struct(text AS count))"
    value_expr = f"struct({counts_expr} AS a, array(struct(9 AS COUNT)) AS b)"
    expected = '{"a":[{"count":5},{"count":0},{"count":0}],"b":[{"count":0}]}'
    assert round_trip_value(spark, value_expr, schema) == expected
    assert round_trip_value(spark, f"if(false, {value_expr}, NULL)", schema) is None


def test_numbers_and_timestamps_convert_as_epoch_milliseconds(spark):
    value_expr = "struct(array(1001L) AS times, timestamp_micros(-1) AS ms)"
    schema = "times ARRAY<TIMESTAMP>, ms BIGINT"
    assert round_trip_value(spark, value_expr, schema) == '{"times":[1001],"ms":-1}'
