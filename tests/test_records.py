"""Tests for tokenization, time functions and JSON payloads. Malformed payloads are synthetic."""

import datetime

import pytest
from pyspark.sql.functions import expr, upper
from pyspark.sql.types import StructType

from leadline.functions.requests import normalize_phone_number, is_due, next_check_ms
from leadline.functions.text import long_words
from leadline.functions.times import epoch_ms, utc_day, utc_hour, week_start_ms
from leadline.operators.records import convert, decode, encode, rekey, unwrap
from leadline.operators.words import count_long_words, posexplode_long_words
from leadline.schemas import QUOTE_SCHEMA, REQUEST_V4_SCHEMA, REQUEST_V6_SCHEMA
from tests.logs import rows


def create_payloads_df(spark, *payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "seq INT, payload STRING")


def test_long_words_preserve_order_and_token_position(spark):
    lines_df = create_payloads_df(
        spark, "some string that we will split by words and filter"
    )
    assert rows(posexplode_long_words(lines_df), "pos", "word") == [
        (1, "string"),
        (9, "filter"),
    ]


def test_long_words_are_counted_case_insensitively_across_lines(spark):
    lines_df = create_payloads_df(
        spark, "a string to filter", "Hey, let's check this STRING", None, "", "!!!"
    )
    assert rows(count_long_words(lines_df)) == [("filter", 1), ("string", 2)]


def test_tokens_contain_only_ascii_letters_digits_and_underscores(spark):
    result_df = create_payloads_df(spark, "Größenordnung snake_case 1234567").select(
        long_words("payload")
    )
    assert result_df.first()[0] == ["enordnung", "snake_case", "1234567"]


def test_days_hours_and_weeks_are_in_utc(spark):
    timestamps_ms = [
        epoch_ms("1969-12-31 23:59:59.999"),
        epoch_ms("2024-01-08T01:00+01:00"),
    ]
    timestamps_df = spark.createDataFrame([(ms,) for ms in timestamps_ms], "ms BIGINT")
    assert rows(timestamps_df, utc_day("ms"), utc_hour("ms"), week_start_ms("ms")) == [
        (datetime.date(1969, 12, 31), 23, epoch_ms("1969-12-29")),
        (datetime.date(2024, 1, 8), 0, epoch_ms("2024-01-08")),
    ]


def test_request_is_due_only_if_pending_and_strictly_past_scheduled_time(spark):
    requests_df = spark.createDataFrame(
        [(0, 99, False), (1, 100, False), (2, 99, True), (3, None, False)],
        "seq INT, scheduled_at_ms BIGINT, forwarded BOOLEAN",
    )
    assert rows(
        requests_df, "seq", is_due(100), next_check_ms("scheduled_at_ms", 10)
    ) == [
        (0, True, 100),
        (1, False, 110),
        (2, False, 100),
        (3, False, None),
    ]


def test_placeholder_phone_numbers_normalize_to_null(spark):
    phone_numbers_df = create_payloads_df(
        spark, "(+999) 123-45", "123 456", "000-000-000", "n/a", None
    )
    assert [
        row[1]
        for row in rows(phone_numbers_df, "seq", normalize_phone_number("payload"))
    ] == [
        "99912345",
        *[None] * 4,
    ]


def test_decode_assigns_status_to_every_payload(spark):
    expected = {
        '{"userId":"u","quotesNumber":3,"extra":{"userId":"x"}}': ("valid", "u", 3),
        '{ "quotesNumber" : "-3", "user\\u0049d" : 17 }': ("valid", "17", -3),
        '{"UserID":"u","quotesNumber":null}': ("valid", None, 0),
        '{"userId":" ","_unparsed":"x"}': ("valid", " ", 0),
        None: ("null_payload", None, None),
        '{"userId":"u","quotesNumber":2147483648}': ("bad_number", None, None),
        '{"quotesNumber":"3\\n"}': ("bad_number", None, None),
        '{"quotesNumber":""}': ("bad_number", None, None),
        **dict.fromkeys(
            [
                "",
                "null",
                "3",
                "[{}]",
                "{bad",
                '{"a":1',
                '{"a":1,}',
                "{'a':1}",
                '{"a":NaN}',
            ],
            ("not_object", None, None),
        ),
    }
    decoded_df = decode(create_payloads_df(spark, *expected), QUOTE_SCHEMA)
    actual = rows(decoded_df, "payload", "status", "value.userId", "value.quotesNumber")
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize("form", ["encode(payload, 'UTF-8')", "parse_json(payload)"])
def test_binary_and_variant_payloads_decode_like_strings(spark, form):
    log_df = create_payloads_df(spark, '{"userId":"Zoë"}').withColumn(
        "payload", expr(form)
    )
    assert rows(decode(log_df, QUOTE_SCHEMA), "value.userId", "value.quotesNumber") == [
        ("Zoë", 0)
    ]


def test_payload_is_parsed_once_regardless_of_filters(spark, capsys):
    decoded_df = decode(create_payloads_df(spark, "{}"), QUOTE_SCHEMA)
    decoded_df.filter("status = 'valid' AND value.userId IS NOT NULL").select(
        "value.*"
    ).explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_encoding_is_canonical_and_stable(spark):
    noncanonical_json = '{"scheduledAt":"5", "contactDetails":{"name":null}, "userId":"\\u00e9/\\"\\n\\u001f😀"}'
    encoded_df = encode(
        decode(create_payloads_df(spark, noncanonical_json, None), REQUEST_V6_SCHEMA)
    ).select("seq", "payload")
    assert rows(encoded_df) == [
        (
            0,
            '{"userId":"é/\\"\\n\\u001F😀","quotesNumber":0,"contactDetails":{},'
            '"deduplicatedNumber":0,"scheduledAt":5,"forwarded":false}',
        ),
        (1, None),
    ]
    assert rows(
        encode(decode(encoded_df, REQUEST_V6_SCHEMA)), "seq", "payload"
    ) == rows(encoded_df)


def test_convert_defaults_missing_fields_and_drops_extra_fields(spark):
    log_df = create_payloads_df(
        spark, '{"userId":"u","contactDetails":{"name":"Ada"}}', None
    )
    widened_df = convert(decode(log_df, REQUEST_V4_SCHEMA), REQUEST_V6_SCHEMA)
    assert rows(
        unwrap(widened_df), "userId", "deduplicatedNumber", "scheduledAt", "forwarded"
    ) == [("u", 0, None, False)]
    assert convert(widened_df, REQUEST_V6_SCHEMA).collect() == widened_df.collect()

    narrowed_df = convert(
        widened_df, StructType.fromDDL("contactDetails STRUCT<name: STRING>")
    )
    assert rows(encode(narrowed_df), "payload") == [
        ('{"contactDetails":{"name":"Ada"}}',),
        (None,),
    ]


def test_rekey_preserves_old_key(spark):
    log_df = spark.createDataFrame(
        [("event", "user")], "record_key STRING, user_id STRING"
    )
    assert rows(rekey(log_df, upper("user_id")), "old_key", "record_key") == [
        ("event", "USER")
    ]
