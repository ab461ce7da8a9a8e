"""Tests for payload encoding, decoding and Kafka record conversion. Malformed payloads are synthetic."""

from pyspark.sql import functions as F

from tests import odd_fleet
from tests.frames import (
    parse_ts,
    create_df,
    payload,
    create_readings_df,
    collect_sorted_rows,
)
from ullage.functions.payloads import (
    decode_messages,
    encode_payload,
    decode_valid_messages,
)
from ullage.schema import READING_COLUMNS, TANK_COL
from ullage.sources.topics import (
    MESSAGES_PER_BLOCK,
    from_kafka_records,
    to_kafka_records,
)

NOON = "2025-01-07 12:00:00.000"
VALID_PAYLOAD = payload(NOON, 4114)

PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        payload(NOON, 0),
        payload(NOON, 65535),
        f'\n {{ "AnalogIN1" : 1 , "ServerDateTime" : "{NOON}" }} ',
        f'{{"Last":{{"AnalogIN1":"x"}},"Flags":[1,{{}}],{VALID_PAYLOAD[1:]}',
        f'{{"Diag":"{"}" * 30_000}",{VALID_PAYLOAD[1:]}',
        f'{{"_unparsed":"a member like any other",{VALID_PAYLOAD[1:]}',
        VALID_PAYLOAD.replace("IN1", "IN\\u0031"),
        VALID_PAYLOAD + " ok }",
        VALID_PAYLOAD + VALID_PAYLOAD[:20],
    ],
    "empty": [None, "", " \t\r\n"],
    "not_object": [
        *(
            "null",
            "17",
            "true",
            '"text"',
            "[]",
            f"[{VALID_PAYLOAD}]",
            "modem restarted",
            f"ok {VALID_PAYLOAD}",
        ),
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:30],
        VALID_PAYLOAD.replace('"', "'"),
        payload(NOON, "007"),
        payload(NOON, "NaN"),
        payload(NOON, '"4114"')[:-1],
    ],
    "bad_time": [
        "{}",
        VALID_PAYLOAD.lower(),
        '{"ServerDateTime":null,"AnalogIN1":1}',
        '{"ServerDateTime":20250107,"AnalogIN1":"x"}',
        f'{{"Last":{VALID_PAYLOAD}}}',
        *(
            payload(time, 1)
            for time in (NOON[:-4], f"{NOON}0", f" {NOON}", f"{NOON}Z", "")
        ),
        payload("2025-02-30 12:00:00.000", 1),
        payload("2025-01-07T12:00:00.000", 1),
    ],
    "bad_value": [
        f'{{"ServerDateTime":"{NOON}"}}',
        f'{{"AnalogIN1":{{"a":[1]}},"ServerDateTime":"{NOON}"}}',
        *(
            payload(NOON, value)
            for value in ("null", '"4114"', '""', "true", "[1]", "1.0", "1e3")
        ),
        *(payload(NOON, value) for value in (-1, 65536, 2**32 + 5, 10**30)),
    ],
}


def test_decode_assigns_first_matching_rejection_reason(spark):
    expected = {
        text: reason for reason, texts in PAYLOADS_BY_REASON.items() for text in texts
    }
    messages = create_df(
        spark, "tank_id bigint, payload string", ((1, text) for text in expected)
    )
    assert (
        dict(collect_sorted_rows(decode_messages(messages), "payload", "reason"))
        == expected
    )


def test_missing_tank_is_lowest_priority_rejection_reason(spark):
    messages = create_df(
        spark, "tank_id bigint, payload string", [(None, VALID_PAYLOAD), (None, "{}")]
    )
    assert collect_sorted_rows(decode_messages(messages), "reason") == [
        ("bad_time",),
        ("no_tank",),
    ]


def test_encode_truncates_to_milliseconds_without_shifting_timestamps(spark):
    readings = create_readings_df(
        spark, [(1, "2025-03-09 00:30:00.123999", 40000), (1, "0987-06-05", -17)]
    )
    assert collect_sorted_rows(readings.select(encode_payload())) == [
        ('{"ServerDateTime":"0987-06-05 00:00:00.000","AnalogIN1":-17}',),
        ('{"ServerDateTime":"2025-03-09 00:30:00.123","AnalogIN1":40000}',),
    ]


def test_readings_round_trip_through_kafka_records(spark):
    readings = create_df(spark, "fuel_readings", odd_fleet.READINGS)
    records = to_kafka_records(readings.select(TANK_COL, encode_payload()))
    decoded = decode_valid_messages(
        from_kafka_records(_to_kafka_source_records(records, F.lit(0)))
    )
    assert collect_sorted_rows(decoded, *READING_COLUMNS) == collect_sorted_rows(
        readings, *READING_COLUMNS
    )


def test_kafka_records_with_null_key_use_default_tank(spark):
    keys_and_offsets = [
        (None, 0),
        ("12", MESSAGES_PER_BLOCK - 1),
        ("pump", MESSAGES_PER_BLOCK),
    ]
    records = create_df(spark, "key string, place bigint", keys_and_offsets).withColumn(
        "value", F.lit(VALID_PAYLOAD)
    )
    messages = from_kafka_records(
        _to_kafka_source_records(records, F.col("place")), default_tank=9
    )
    _, tanks, blocks, times = zip(
        *collect_sorted_rows(
            messages, "msg_offset", TANK_COL, "block_id", "appended_at"
        ),
        strict=True,
    )
    assert tanks == (9, 12, None)
    assert blocks[0] == blocks[1] != blocks[2]
    assert set(times) == {parse_ts("1970-01-02 00:00")}


def _to_kafka_source_records(records, offset):
    return records.select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(0).alias("partition"),
        offset.cast("long").alias("offset"),
        F.timestamp_seconds(F.lit(86400)).alias("timestamp"),
    )
