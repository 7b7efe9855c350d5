"""Tests for column expressions on synthetic edge-case values."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from roomtone.functions import bands, text, times, wire
from roomtone.functions.lookup import InlineMap, TooLargeToInlineError
from roomtone.operators.records import records_to_posts, to_records, with_payload
from roomtone.sources import schemas
from tests.samples import at, make_record, naive_at
from tests.support import make_df, get_physical_plan, rows, to_tuples

PAYLOAD_SCHEMA = "username string, message string, timestamp string, channel string"


def evaluate(spark, expression: Column, values, data_type: str = "string") -> list:
    """Evaluate an expression with the values in column ``x``, returning results in input order."""
    input_df = make_df(spark, list(enumerate(values)), f"number int, x {data_type}")
    return [
        value
        for _, value in sorted(
            to_tuples(input_df.select("number", expression).toArrow())
        )
    ]


def check(spark, expression: Column, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_tokens_are_lowercase_sequences_of_letters_and_ascii_apostrophes(spark):
    cases = {
        "Don't STOP": ["don't", "stop"],
        "don’t x1y a_b": ["don", "t", "x", "y", "a", "b"],
        "Ärger😀СЛОВО\nゆろね": ["ärger", "слово", "ゆろね"],
        "cafés": ["cafe", "s"],
        "... 42": [],
        "": [],
        None: None,
    }
    check(spark, text.tokens("x"), cases)


def test_extract_nickname_returns_text_before_first_exclamation_mark(spark):
    cases = {
        "ann!u@h": "ann",
        "server.name": "server.name",
        "a!b!c": "a",
        "!u@h": "",
        None: None,
    }
    check(spark, text.extract_nickname("x"), cases)


def test_extract_addressee_requires_text_before_colon(spark):
    cases = {
        "ann: hi: ho": "ann",
        " ann :": " ann ",
        ": hi": None,
        "hi": None,
        None: None,
    }
    check(spark, text.extract_addressee("x"), cases)


def test_label_handles_band_boundaries_and_invalid_scores(spark):
    scores = [-1.0, -0.51, -0.5, -1e-30, -0.0, 0.0, 1e-30, 0.49, 0.5, 1.0]
    expected = [label for label in bands.LABELS for _ in range(2)]
    assert evaluate(spark, bands.label("x"), scores, "float") == expected
    assert (
        evaluate(spark, bands.label("x"), [None, math.nan, -1.01, 1.01], "float")
        == [None] * 4
    )


def test_score_buckets_are_monotonic(spark):
    positive_scores = [1e-45, 1e-30, 0.001, 0.49, 0.5, 1.0]
    scores = [*(-score for score in reversed(positive_scores)), 0.0, *positive_scores]
    buckets = evaluate(spark, bands.score_bucket("x"), scores, "float")
    assert buckets == sorted(buckets)


def test_parse_utc_accepts_only_valid_timestamps_in_payload_format(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00.5": naive_at("02:30:00.500000", day=10),
        "2024-03-01T00:00:00.000001": naive_at("00:00:00.000001"),
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2024-03-01",
        " 2024-03-01T00:00:00",
        "2024-3-1T0:0:0",
        "",
    ]
    check(spark, times.parse_utc("x"), valid | dict.fromkeys([*invalid, None]))


def test_format_utc_writes_six_fractional_digits_or_none(spark):
    cases = {
        at("02:30", day=10): "2024-03-10T02:30:00",
        at("00:00:01.000120"): "2024-03-01T00:00:01.000120",
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC): "1969-12-31T23:59:59.000005",
        None: None,
    }
    check(spark, times.format_utc("x"), cases, "timestamp")


def test_periods_align_to_utc_before_and_after_epoch(spark):
    timestamps = [
        at("00:09:59.999999"),
        at("00:10"),
        datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
    ]
    starts = evaluate(
        spark, times.period_start("x", times.TEN_MINUTES), timestamps, "timestamp"
    )
    assert starts == [
        naive_at("00:00"),
        naive_at("00:10"),
        datetime(1969, 12, 31, 23, 50),
    ]
    days = evaluate(spark, times.utc_day("x"), timestamps, "timestamp")
    assert days == [date(2024, 3, 1), date(2024, 3, 1), date(1969, 12, 31)]


def test_payloads_round_trip_as_single_line_json(spark):
    texts = [
        None,
        "",
        " ",
        '"q" \\ \\n',
        "a\r\nb\x00\x1f ",
        "😀é́",
        "null",
        "x" * 30_000,
    ]
    payloads_df = make_df(spark, [(value,) * 4 for value in texts], PAYLOAD_SCHEMA)
    records_df = to_records(payloads_df)

    assert rows(with_payload(records_df).drop("value")) == rows(payloads_df)
    assert {json.loads(value)["message"] for (value,) in rows(records_df)} == set(texts)
    assert not any("\n" in value or "\r" in value for (value,) in rows(records_df))


def test_decoding_reads_only_schema_fields_from_complete_json_objects(spark):
    # These records are synthetic, and most are intentionally malformed.
    cases = {
        b'{"message":"hi","@version":"1","username":"ann"}': ("ann", "hi"),
        b' { "message" : 5 , "username" : true } ': ("true", "5"),
        b'{"Message":"hi","payload":{"username":"ann"}}': (None, None),
        b'{"message":"a\xffb"}': (None, "a�b"),
        b'{"username":"ann","message":"cut': (None, None),
        b'{"username":"ann","message":"hi"': (None, None),
        b'{"username":"ann","message":"short escape \\u12"}': (None, None),
        b'[{"message":"hi"}]': (None, None),
        b"": (None, None),
        None: (None, None),
    }
    records_df = make_df(spark, [(value,) for value in cases], "value binary")
    decoded_rows = rows(with_payload(records_df), "value", "username", "message")
    assert {
        value: (username, message) for value, username, message in decoded_rows
    } == cases


def test_filter_on_decoded_fields_parses_json_once(spark, data_dir):
    decoded_df = with_payload(spark.read.parquet(f"{data_dir}/topic_records.parquet"))
    filtered_df = decoded_df.filter(isnotnull("message") & isnotnull("username"))
    assert get_physical_plan(filtered_df).count("from_json") == 1


def test_records_to_posts_assigns_one_id_per_partition_and_offset(spark):
    records = [
        make_record(1),
        make_record(1),
        make_record(1, partition=1),
        make_record(0, partition=1),
    ]
    posts = rows(records_to_posts(make_df(spark, records, schemas.TOPIC_RECORDS)))
    assert len(posts) == 4 and len({post[0] for post in posts}) == 3
    assert posts[0][1:] == ("ann", "hi", "2024-03-01T12:00:00", None, naive_at("12:00"))


def test_log_line_has_no_control_characters(spark):
    payloads_df = make_df(spark, [("ann", "a\nb\x1b[2J", None, "#a")], PAYLOAD_SCHEMA)
    assert rows(payloads_df.select(wire.format_log_line())) == [("- #a <ann> a b [2J",)]


def test_inline_map_matches_exact_keys_and_enforces_size_limit(spark):
    entries = {f"w{i}": i for i in range(500)} | {"": -1, '}"\\': -2, "é😀": -3}
    lookup_df = make_df(spark, list(entries.items()), "key string, value int")
    check(
        spark, InlineMap.of(lookup_df).get(col("x")), entries | {"W1": None, None: None}
    )

    with pytest.raises(TooLargeToInlineError):
        InlineMap.of(lookup_df, max_entries=len(entries) - 1)
