"""Edge cases of the column functions: decoding, counts, time stamps and codecs."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alarmscope.functions import codec, stamps, wire
from alarmscope.operators import decode
from tests import plain_decoder as P

# A message in the wire format, made up for the test.
SAMPLE = ('{"timestamp":"2021-08-06","serverId":"5","cpuCore":"6","memlast":"82",'
          '"disklast":"2450","location":"印度","alarmCount":"4"}')


def _decode_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = decode.parse_payload(df, F.col("t")).orderBy("i").collect()
    return [(r.outcome, r.alarm_count) for r in out]


def test_sample_record_decodes_and_reencodes(spark):
    df = spark.createDataFrame([(SAMPLE,)], "t string")
    row = decode.parse_payload(df, F.col("t")).first()
    assert (row.f_timestamp, row.f_serverId, row.f_location, row.alarm_count) == ("2021-08-06", "5", "印度", 4)
    values = [F.col(f"f_{n}") for n in wire.WIRE_NAMES]
    again = decode.parse_payload(df, F.col("t")).select(codec.json_object(list(zip(wire.WIRE_NAMES, values)))).first()[0]
    assert again == SAMPLE


@pytest.mark.parametrize("value,want", [
    ('"4"', ("accepted", 4)), ("4", ("accepted", 4)), ('"+4"', ("accepted", 4)), ('"007"', ("accepted", 7)),
    ('"-4"', ("accepted", -4)), ('"9223372036854775807"', ("accepted", 9223372036854775807)),
    ('"-9223372036854775808"', ("accepted", -9223372036854775808)),
    ('"9223372036854775808"', ("invalid_count", None)), ('"4.0"', ("invalid_count", None)),
    ('" 4"', ("invalid_count", None)), ('"4\\n"', ("invalid_count", None)), ('""', ("invalid_count", None)),
    ('"x"', ("invalid_count", None)), ("true", ("invalid_count", None)), ('"４"', ("invalid_count", None)),
    ("null", ("missing_count", None)),
])
def test_count_values(spark, value, want):
    text = SAMPLE.replace('"alarmCount":"4"', f'"alarmCount":{value}')
    assert _decode_texts(spark, [text]) == [want]


def test_whole_payload_cases(spark):
    texts = [
        SAMPLE[:-5], "[" + SAMPLE + "]", "", "null", None, '"' + SAMPLE.replace('"', '""') + '"',
        '{"alarmCount":"4"}', '{"AlarmCount":"4"}', '{"alarmCount":"1","alarmCount":"2"}',
        SAMPLE + " trailing", SAMPLE + "]x}", "  " + SAMPLE + "\n", "{alarmCount:3}", "{'alarmCount':'3'}",
        SAMPLE + SAMPLE, SAMPLE + "," + SAMPLE, "1772409600\t5\t6\t82\t2450\t印度\t4",
    ]
    got = _decode_texts(spark, texts)
    assert got == [
        ("malformed_json", None), ("malformed_json", None), ("malformed_json", None), ("malformed_json", None),
        ("malformed_json", None), ("malformed_json", None), ("accepted", 4), ("missing_count", None),
        ("accepted", 2), ("malformed_json", None), ("malformed_json", None), ("accepted", 4), ("accepted", 3),
        ("malformed_json", None), ("malformed_json", None), ("malformed_json", None), ("malformed_json", None),
    ]
    assert got == [(P.classify(t)[0], P.classify(t)[2]) for t in texts]


@pytest.mark.parametrize("line,want", [
    ('"{""a"":""4""}"', '{"a":"4"}'), ('"{""a"":""""}"', '{"a":""}'), ('"a"""b"', 'a""b'),
    ('a""b', 'a""b'), ('"a', '"a'), ('""', ""), ('"', '"'), (None, None), ('"x"\r', '"x"\r'),
])
def test_unquote_csv(spark, line, want):
    df = spark.createDataFrame([(line,)], "t string")
    assert df.select(codec.unquote_csv(F.col("t"))).first()[0] == want


@pytest.mark.parametrize("raw,want", [
    ("1628208000", dt.datetime(2021, 8, 6)), ("2021-08-06", dt.datetime(2021, 8, 6)), ("+1628208000", dt.datetime(2021, 8, 6)),
    ("2021-13-06", None), (None, None), ("9223372036854775807", None), ("1628208000000", None),
    ("-62135596800", dt.datetime(1, 1, 1)), ("253402300799", dt.datetime(9999, 12, 31, 23, 59, 59)),
    ("253402300800", None), ("2021-02-29", None), ("0000-01-01", None), (" 1628208000", None), ("2021-8-06", None),
])
def test_event_time(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(F.unix_seconds(stamps.event_time(F.col("t")))).first()[0]
    epoch = dt.datetime(1970, 1, 1)
    assert got == (None if want is None else int((want - epoch).total_seconds()))


def test_stamps_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 5, 23, 30, 0, 999999),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(stamps.epoch_text(F.col("ts")), stamps.date_text(F.col("ts")),
                                     stamps.utc_hour(F.col("ts")).cast("long")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len({tuple(r) for r in results}) == 1


text_values = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(text_values, text_values, st.integers(-2**63, 2**63 - 1)), min_size=1, max_size=8))
def test_json_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "server_id string, location string, alarm_count bigint")
    encoded = df.select("server_id", "location", "alarm_count", codec.json_object([
        ("serverId", F.col("server_id")), ("location", F.col("location")),
        ("alarmCount", F.col("alarm_count"))]).alias("t"))
    for r in decode.parse_payload(encoded, F.col("t")).collect():
        assert r.outcome == "accepted"
        assert (r.f_serverId, r.f_location, r.alarm_count) == (r.server_id, r.location, r["alarm_count"])
        assert json.loads(r.t) == {"serverId": r.server_id, "location": r.location, "alarmCount": str(r["alarm_count"])}


@settings(max_examples=30, deadline=None)
@given(st.lists(text_values, min_size=1, max_size=8))
def test_csv_quoting_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    quoted = df.select("v", F.concat(F.lit('"'), F.replace(F.col("v"), F.lit('"'), F.lit('""')), F.lit('"')).alias("q"))
    for r in quoted.select("v", codec.unquote_csv(F.col("q")).alias("back")).collect():
        assert r.back == r.v
