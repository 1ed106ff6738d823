"""Column expressions: time parsing, JSON codec and labels on hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import decode_value, format_iso, is_json_object, legend_label, parse_event_time, share_label, type_label
from clickpulse.operators.events import decode_records, encode_events, normalize_missing, valid_events
from clickpulse.operators.topic_audit import quarantine
from clickpulse.schemas import EVENT_COLUMNS, RAW_EVENTS_SCHEMA
from clickpulse.session import utc

UTC = dt.timezone.utc


def _instants(spark, texts):
    with utc(spark):
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", F.unix_micros(parse_event_time("t")).alias("us")
        )
    return {r.t: r.us for r in df.collect()}


def test_event_time_forms(spark):
    same = ["2024-01-01 00:00:05 UTC", "2024-01-01T00:00:05Z", "2024-01-01 02:00:05+02:00"]
    got = _instants(spark, same + ["2024-01-01", "2025-02-01 00:12:10"])
    expected = int(dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=UTC).timestamp() * 1_000_000)
    assert {got[t] for t in same} == {expected}
    assert got["2024-01-01"] == int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp() * 1_000_000)
    assert got["2025-02-01 00:12:10"] == int(dt.datetime(2025, 2, 1, 0, 12, 10, tzinfo=UTC).timestamp() * 1_000_000)


def test_bad_event_times_are_null(spark):
    bad = ["nope", "", "2024-02-30 00:00:00 UTC", "2025-13-01 00:00:00 UTC", "1740000000", "N/A", "yesterday", "12:34:56", None]
    got = _instants(spark, bad)
    assert all(got[t] is None for t in bad)


def test_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _instants(spark, ["2025-02-01 00:12:10"])
        with utc(spark):
            text = spark.createDataFrame([("2025-02-01 00:00:05",)], "t string").select(
                format_iso(parse_event_time("t")).alias("s")
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["2025-02-01 00:12:10"] == int(dt.datetime(2025, 2, 1, 0, 12, 10, tzinfo=UTC).timestamp() * 1_000_000)
    assert text.first().s == "2025-02-01T00:00:05Z"


# Payloads below are made up for the test.
PAYLOADS = [
    ('{"event_time":"2024-01-01 00:00:05 UTC","event_type":"view","product_id":1.0,"category_id":"7",'
     '"price":"2.5","user_id":5,"brand":5}'),
    '  {"event_type":"view","price":NaN, "extra": 1}  ',
    '[{"event_type":"view"}]',
    "<broken>",
    "",
    None,
    '{"event_type":"view"',
    '{"Event_Type":"view"}',
    '{"event_type":"a","user_id":2.1874630000480003e+18,"category_id":2187463000231000700}',
]


def test_decoding_rules(spark):
    df = spark.createDataFrame([(i, p.encode() if p is not None else None) for i, p in enumerate(PAYLOADS)], "offset long, value binary")
    got = {r.offset: r for r in decode_records(df.withColumn("partition", F.lit(0)), ["offset"]).collect()}
    first = got[0]
    assert first.event_type == "view" and first.user_id == 5 and first.brand == "5"
    assert first.product_id is None and first.category_id is None and first.price is None
    assert got[1].event_type == "view" and got[1].price != got[1].price  # NaN
    for i in (2, 3, 4, 5, 6, 7):
        assert all(getattr(got[i], c) is None for c in EVENT_COLUMNS), i
    assert got[8].user_id is None and got[8].category_id == 2187463000231000700


def test_json_object_check(spark):
    texts = ['  {"a":1}  ', '{"price":NaN}', "[1]", "<broken>", '{"a":', "", "NaN", "5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok"))
    got = {r.t: r.ok for r in df.collect()}
    assert got['  {"a":1}  '] and got['{"price":NaN}']
    assert not any(got[t] for t in texts[2:])


def test_encode_decode_round_trip(spark, sf001):
    raw = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(f"{sf001}/raw_events.parquet")
    encoded = encode_events(raw, "user_id")
    decoded = encoded.select("line_no", F.inline(F.array(decode_value(F.col("value").cast("binary")))))
    expected = normalize_missing(raw, ["price"]).select("line_no", *EVENT_COLUMNS)
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0
    keys = encoded.join(raw.select("line_no", "user_id"), "line_no")
    assert keys.filter(~F.col("key").eqNullSafe(F.col("user_id").cast("string"))).count() == 0


def test_key_field_choice(spark):
    row = (1, "f.csv", "2024-01-01 00:00:00 UTC", "view", 7, 2187463000231000700, None, "b", float("nan"), 5, "s")
    df = spark.createDataFrame([row], RAW_EVENTS_SCHEMA)
    assert encode_events(df, "User_ID").first().key is None
    assert encode_events(df, None).first().key == "5"
    assert encode_events(df, "category_id").first().key == "2187463000231000700"
    assert encode_events(df, "category_code").first().key is None
    assert '"price":null' in encode_events(df).first().value


def test_valid_events_keep_types_exactly(spark):
    df = spark.createDataFrame(
        [(" view", "2024-01-01"), ("", "2024-01-01"), (None, "2024-01-01"), ("View", "bad")],
        "event_type string, event_time string",
    )
    with utc(spark):
        kept = sorted(r.event_type for r in valid_events(df).collect())
    assert kept == ["", " view"]


def test_labels(spark):
    df = spark.createDataFrame([("remove_from_cart",), ("VIEW",), ("",), ("view",)], "t string")
    got = {r.t: r.l for r in df.select("t", type_label("t").alias("l")).collect()}
    assert got == {"remove_from_cart": "Remove_from_cart", "VIEW": "View", "": "", "view": "View"}
    shares = spark.createDataFrame([("cart", 27.5), ("purchase", 2.5), ("view", 70.0)], "t string, p double")
    out = {r.t: (r.s, r.g) for r in shares.select("t", share_label("p").alias("s"), legend_label("t", "p").alias("g")).collect()}
    assert out["purchase"] == ("", "purchase (2.5%)")
    assert out["cart"] == ("27.5%", "cart (27.5%)")


def test_only_one_json_object_is_an_event(spark):
    good = '{"event_type": "view", "price": 1.5}'
    # Made-up payloads, most of them broken on purpose.
    cases = {
        good: ("view", 1.5),
        f" {good} ": ("view", 1.5),
        f"{good} junk": (None, None),
        f"{good}{good}": (None, None),
        f"{good},{good}": (None, None),
        f"[{good}]": (None, None),
        f"{good}]": (None, None),
        f"{good}] junk": (None, None),
        f'{good}],"x":[1': (None, None),
        f"{good},{{}}],{{}}": (None, None),
        "{'event_type': 'view'}": (None, None),
        "": (None, None),
        '{"event_type": "view", "price": "NaN"}': ("view", None),
        '{"event_type": "view", "price": "Infinity"}': ("view", None),
        '{"event_type": "view", "price": "2"}': ("view", None),
    }
    df = spark.createDataFrame([(t,) for t in cases] + [('{"event_type": "a", "price": NaN}',)], "t string")
    rows = df.select("t", F.inline(F.array(decode_value("t")))).collect()
    assert {r.t: (r.event_type, r.price) for r in rows if r.t in cases} == cases
    assert [str(r.price) for r in rows if r.t not in cases] == ["nan"]


def test_numbers_in_text_fields_keep_their_spelling(spark):
    # Made-up payloads.
    spelled = ["1.50", "1e5", "-0", "12345678901234567890123", "5"]
    texts = [f'{{"event_type" : {n} , "price": 2.50}}' for n in spelled] + ['{"event_type":"say \\"brand\\": 1.50,"}', '{"event_type": 01.5}']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = df.select("i", F.inline(F.array(decode_value("t")))).orderBy("i").collect()
    assert [r.event_type for r in rows] == [*spelled, 'say "brand": 1.50,', None]


def test_records_that_are_not_one_object_are_quarantined(spark):
    # A made-up payload with text after its object.
    text = '{"event_type":"view","event_time":"2025-02-01 00:00:00 UTC"}'
    df = spark.createDataFrame([(0, 0, text), (0, 1, text + "] junk")], "partition int, offset long, value string")
    found = quarantine(df.withColumn("timestamp", F.lit("2025-02-01").cast("timestamp"))).collect()
    assert [(r.offset, r.reason) for r in found] == [(1, "unparsed")]
