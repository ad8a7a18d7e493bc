"""Unit tests for ingestion, parsing and windowing. The malformed payloads are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from clickstrata.operators.layers import (
    validate_messages,
    parse_requests,
    to_bronze,
    to_gold,
    to_messages,
    to_silver,
)
from clickstrata.schemas import CLICK_FIELDS, LOG_SCHEMA
from tests.helpers import (
    NOON,
    assert_same_rows,
    at,
    click,
    make_df,
    message,
    make_payload,
)

REQUESTS_SCHEMA = "received_at timestamp, body string"


def make_bronze_df(spark, payloads):
    return to_bronze(
        make_df(spark, [message(*record) for record in enumerate(payloads)], LOG_SCHEMA)
    )


def published(spark, bodies, received_at=NOON):
    requests_df = make_df(
        spark, [(received_at, body) for body in bodies], REQUESTS_SCHEMA
    )
    return [
        row.value.decode() for row in to_messages(parse_requests(requests_df)).collect()
    ]


def test_ingestion_accepts_only_a_single_valid_json_object(spark):
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "1",
        '"text"',
        "[{}]",
        "{'cost':'1'}",
        '{"cost":NaN}',
    ]
    invalid_bodies += [
        '{"cost":01}',
        '{"a":1,}',
        '{"a":',
        "{} junk",
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
    ]
    assert published(spark, invalid_bodies) == []
    assert len(published(spark, ["{}", ' \n{"unknown": {"cost": [1]}}\n'])) == 2


def test_ingestion_serializes_all_fields_in_order_and_preserves_number_formatting(
    spark,
):
    body = (
        '{"cost": 0.40, "adId": "a", "adId": true, "USERID": "u", "eventId": 12345678.90,'
        ' "eventTime": "never", "country": 1e2, "device": "é/😀\\n\\u0001\\"cost\\":1,"}'
    )
    assert published(spark, [body]) == [
        '{"eventId":"12345678.90","userId":null,"adId":"true","campaignId":null,"country":"1e2",'
        '"device":"é/😀\\n\\u0001\\"cost\\":1,","eventTime":"2026-03-20T12:00:00Z","cost":"0.40"}'
    ]


@pytest.mark.parametrize(
    "seconds, text", [(0, "00Z"), (0.25, "00.250Z"), (1e-6, "00.000001Z")]
)
def test_ingestion_formats_event_time_with_minimal_lossless_precision(
    spark, seconds, text
):
    (value,) = published(spark, ["{}"], at(seconds))
    assert json.loads(value)["eventTime"] == f"2026-03-20T12:00:{text}"


def test_ingestion_uses_current_time_when_received_at_is_missing(spark):
    start_time = datetime.now()
    (row,) = to_messages(
        parse_requests(make_df(spark, [("{}",)], "body string"))
    ).collect()
    event_time = datetime.fromisoformat(json.loads(row.value)["eventTime"]).replace(
        tzinfo=None
    )
    assert start_time <= event_time == row.timestamp <= datetime.now()


def test_ingestion_accepts_click_fields_as_columns(spark):
    clicks_df = make_df(
        spark, [(7, 0.4, "x", NOON)], "eventId int, cost double, x string, t timestamp"
    )
    messages_df = to_messages(
        parse_requests(clicks_df.withColumnRenamed("t", "received_at"))
    )
    assert [messages_df.first().value.decode()] == published(
        spark, ['{"eventId":7,"cost":0.4}']
    )


@search_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.fixed_dictionaries(dict.fromkeys(CLICK_FIELDS, st.none() | st.text())))
)
def test_ingestion_preserves_arbitrary_text(spark, clicks):
    values = published(spark, [json.dumps(fields) for fields in clicks])
    assert [json.loads(value) for value in values] == [
        fields | {"eventTime": "2026-03-20T12:00:00Z"} for fields in clicks
    ]


def test_bronze_keeps_null_empty_and_undecodable_payloads(spark):
    rows = (
        make_bronze_df(spark, [None, b"", b" x ", b"\xff"]).orderBy("offset").collect()
    )
    assert [row.raw_json for row in rows] == [None, "", " x ", "\ufffd"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_assigns_reasons_and_silver_drops_only_invalid_rows(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = {
        make_payload(): None,
        make_payload().replace('"', "'"): None,
        make_payload() + " junk": None,
        make_payload(eventId="", campaignId="", userId=None, country=None): None,
        make_payload(cost="NaN"): None,
        make_payload(_malformed="only a key"): None,
        None: "no_payload",
        "": "no_payload",
        " \n": "not_object",
        "null": "not_object",
        f"[{make_payload()}]": "not_object",
        make_payload()[:-1]: "not_object",
        "{}": "no_event_id",
        make_payload()[:-1] + ', "eventId": null}': "no_event_id",
        make_payload().replace("campaignId", "CampaignId"): "no_campaign_id",
        make_payload(eventTime="10:00:00"): "bad_time",
        make_payload(eventTime="2026-05-01T25:00:00Z"): "bad_time",
        make_payload(eventTime="2026-02-30", cost=None): "bad_time",
        make_payload(cost=""): "bad_cost",
        make_payload(cost="1,000"): "bad_cost",
    }
    bronze_df = make_bronze_df(spark, cases)
    reasons = [
        row.reason for row in validate_messages(bronze_df).orderBy("offset").collect()
    ]
    assert reasons == list(cases.values())
    assert to_silver(bronze_df).count() == reasons.count(None)


def test_silver_casts_timestamps_and_costs(spark):
    payloads = [
        make_payload(eventTime="2026-05-01T23:30:00-05:00", cost=-2),
        make_payload(eventTime=" 2026-05-01 10:00:00.123456789 ", cost=" 1e2 "),
        make_payload(eventTime="2026-05-01", cost="-Infinity"),
    ]
    assert_same_rows(
        to_silver(make_bronze_df(spark, payloads)).select(
            "clickTS", "clickDate", "cost", "revenue"
        ),
        [
            (datetime(2026, 5, 2, 4, 30), date(2026, 5, 1), "-2", -2.0),
            (datetime(2026, 5, 1, 10, 0, 0, 123456), date(2026, 5, 1), " 1e2 ", 100.0),
            (datetime(2026, 5, 1), date(2026, 5, 1), "-Infinity", -math.inf),
        ],
    )


def test_gold_windows_are_half_open_and_include_negative_and_infinite_revenue(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    clicks = [
        click(),
        click(),
        click(when=at(299.999999), revenue=-0.5),
        click(when=before_epoch),
    ]
    clicks += [
        click(when=at(300), revenue=math.inf),
        click(when=at(301), revenue=-math.inf),
    ]
    assert_same_rows(
        to_gold(make_df(spark, clicks)),
        [
            ("c", at(0), at(300), 3, 1.5),
            ("c", at(300), at(600), 2, math.nan),
            ("c", datetime(1969, 12, 31, 23, 55), datetime(1970, 1, 1), 1, 1.0),
        ],
    )


def test_silver_accepts_invalid_utf8_and_java_double_literals(spark):
    payloads = [
        make_payload("a?").encode().replace(b"?", b"\xff"),
        make_payload(cost="1d"),
        make_payload(cost="0x1p3"),
    ]
    silver_df = to_silver(make_bronze_df(spark, payloads))["eventId", "revenue"]
    assert_same_rows(
        silver_df, [("a\N{REPLACEMENT CHARACTER}", 1.0), ("e", 1.0), ("e", 8.0)]
    )
