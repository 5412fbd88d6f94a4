"""Click-line parsing, quarantine, labels and rendering on hand-built rows."""

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.operators import clicks
from clickpulse.sources.messages import decode_messages, distinct_messages
from clickpulse.sources.tables import CLICK_LOG
from tests.helpers import rows

STAMP = datetime(2024, 3, 4, tzinfo=timezone.utc)


def message_log(spark, values):
    """A message log with one message per value, at offsets 0, 1, 2..."""
    data = [("ad_clicks", 0, i, STAMP, None, v if v is None or isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(data, CLICK_LOG)


EDGE_LINES = [
    ("1,a,b", "too_few_fields"),
    ("x,a,b,100,1", "bad_timestamp"),
    ("1 ,a,b,100,1", "bad_timestamp"),
    ("\t1,a,b,100,1", "bad_timestamp"),
    ("1.5,a,b,100,1", "bad_timestamp"),
    ("1,a,b,100,", "too_few_fields"),
    ("1,a,b,100,,,", "too_few_fields"),
    ("", "too_few_fields"),
    (",,,,", "too_few_fields"),
    ("99999999999999999999,a,b,100,1", "bad_timestamp"),
    ("1\n,a,b,100,1", "bad_timestamp"),
    (",a,b,100,1", "bad_timestamp"),
    (None, "null_value"),
]


def test_rejects_edge_lines(spark):
    log = message_log(spark, [v for v, _ in EDGE_LINES])
    got = {r["offset"]: r["reason"] for r in clicks.reject_clicks(log).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(EDGE_LINES)}
    assert clicks.parse_clicks(log).count() == 0


def test_accepts_and_keeps_fields_exactly(spark):
    lines = [
        "1,a,b,100,1,extra",
        "1,north_east,b,100,7",
        "+5,a,,100,9",
        "-007,Håvik Rim, x ,u,4242",
        "1,a,b,100,1,,,",
        "9223372036854775807,a,b,c,d",
    ]
    parsed = rows(clicks.parse_clicks(message_log(spark, lines)), "offset", *clicks.CLICK_COLUMNS)
    assert parsed == [
        (0, 1, "a", "b", "100", "1"),
        (1, 1, "north_east", "b", "100", "7"),
        (2, 5, "a", "", "100", "9"),
        (3, -7, "Håvik Rim", " x ", "u", "4242"),
        (4, 1, "a", "b", "100", "1"),
        (5, 9223372036854775807, "a", "b", "c", "d"),
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up corrupted bytes for the test: an invalid lead byte and a truncated sequence.
    log = message_log(spark, [b"\xff1,a,b,c,d", b"1,\xe2\x82,b,c,d"])
    assert rows(clicks.reject_clicks(log), "value", "reason") == [("�1,a,b,c,d", "bad_timestamp")]
    assert rows(clicks.parse_clicks(log), "area") == [("�",)]
    decoded = rows(decode_messages(log), "value")
    assert decoded == [("1,�,b,c,d",), ("�1,a,b,c,d",)]


def test_copies_collapse_but_resent_lines_stay(spark):
    line = b"1709510400000,East,Fennimoor,10001822,3403"
    data = [
        ("ad_clicks", 0, 7, STAMP, None, line),
        ("ad_clicks", 0, 7, STAMP, None, line),
        ("ad_clicks", 3, 2, STAMP, None, line),
    ]
    log = spark.createDataFrame(data, CLICK_LOG)
    assert distinct_messages(log).count() == 2
    assert rows(clicks.parse_clicks(log), "partition", "offset") == [(0, 7), (3, 2)]


def test_labels_follow_zone_and_ignore_session_zone(spark):
    # 2024-01-01 16:00:00 UTC, which is 2024-01-02 00:00 in Shanghai.
    log = message_log(spark, ["1704124800000,East,Shanghai,104,5", "300000000000000,a,b,c,d", "1709510400,a,b,c,d"])
    for session_zone in ["UTC", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            utc = rows(clicks.enrich_clicks(clicks.parse_clicks(log)), "offset", "day", "minute", "hm")
            shanghai = rows(clicks.enrich_clicks(clicks.parse_clicks(log), "Asia/Shanghai"), "offset", "day", "hm")
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert utc == [
            (0, "2024-01-01", "2024-01-01 16:00", "16:00"),
            (1, None, None, None),
            (2, "1970-01-20", "1970-01-20 18:51", "18:51"),
        ]
        assert shanghai[0] == (0, "2024-01-02", "00:00")
    event = clicks.enrich_clicks(clicks.parse_clicks(log)).where("offset = 0").first()["event_time"]
    assert event.replace(tzinfo=timezone.utc).timestamp() * 1000 == 1704124800000


field = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), max_size=6)


@settings(max_examples=25, deadline=None)
@given(
    ts=st.integers(min_value=-(2**63), max_value=2**63 - 1),
    area=field,
    city=field,
    user=field,
    ad=field.filter(lambda s: s != ""),
)
def test_render_then_parse_round_trips(spark, ts, area, city, user, ad):
    typed = spark.createDataFrame(
        [("t", 0, 0, ts, area, city, user, ad)],
        "topic string, partition int, offset bigint, ts_ms bigint, area string, city string, user_id string, ad_id string",
    )
    lines = clicks.render_lines(typed).select("topic", "partition", "offset", F.col("line").alias("line"))
    back = clicks.split_outcomes(clicks.classify_lines(lines), ["offset"], clicks.CLICK_COLUMNS)
    assert rows(back, *clicks.CLICK_COLUMNS) == [(ts, area, city, user, ad)]


@pytest.mark.parametrize("bad", ["1,a,b,100,", "x,a,b,100,1"])
def test_accepted_plus_rejected_is_every_message(spark, bad):
    log = message_log(spark, ["1,a,b,100,1", bad, None, "2,a,b,100,1"])
    assert clicks.parse_clicks(log).count() + clicks.reject_clicks(log).count() == 4
