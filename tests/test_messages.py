"""Message decoding: odd messages, quarantine accounting, encode/decode round trip."""

from pyspark.sql import functions as F

from rhythmlake.sources.messages import decode_messages, decode_messages_with_position, encode_messages, rejected_messages

# Made-up device messages for the test, including broken ones.
VALUES = [
    '{"patient_id": "P1", "timestamp": "2026-05-04T10:11:12.345678+00:00", "channel_0": 0.1, "sample_index": 1}',
    '{"patient_id": "P1", "timestamp": "2026-05-04T10:11:13Z", "channel_0": NaN}',
    '{"patient_id": "P1 ", "timestamp": "2026-05-04T10:11:14.5Z", "channel_0": "lead_off", "is_arrhythmia": true}',
    '{"patient_id": null, "timestamp": "2026-05-04T10:11:15+00:00"}',
    '{"patient_id": "P2", "timestamp": "2026-05-04T10:11:1',
    '{"patient_id": "P2", "timestamp": ""}',
    '{"patient_id": "P2", "timestamp": "2026-05-04T10:11:16"}',
    '{"patient_id": "P2"}',
    None,
]


def raw(spark):
    rows = [(i, None if v is None else bytearray(v.encode())) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "offset bigint, value binary").withColumn("partition", F.lit(0))


def test_decode_keeps_partial_rows(spark):
    rows = decode_messages(raw(spark)).orderBy("event_time").collect()
    assert [r["patient_id"] for r in rows] == ["P1", "P1", "P1 ", None]
    assert rows[0]["event_time"].isoformat() == "2026-05-04T10:11:12.345678"
    assert rows[1]["channel_0"] != rows[1]["channel_0"]  # NaN stays NaN
    assert rows[2]["channel_0"] is None and rows[2]["is_arrhythmia"] is True


def test_every_row_accounted_once(spark):
    df = raw(spark)
    rejected = {r["offset"]: r["reason"] for r in rejected_messages(df).collect()}
    assert rejected == {4: "malformed", 5: "bad_timestamp", 6: "bad_timestamp", 7: "bad_timestamp", 8: "malformed"}
    assert decode_messages(df).count() + len(rejected) == df.count()


def test_encode_then_decode_is_identity(spark):
    samples = spark.createDataFrame(
        [("P9", "wearable_P9", "2026-05-04T10:11:12.000001+00:00", 5, -0.25, 0.5, 360, "V",
          "Premature ventricular contraction", True),
         ("", None, "2026-05-04T10:11:12.500000+00:00", None, None, 1.0, None, "", "", False)],
        "patient_id string, device_id string, timestamp string, sample_index bigint, channel_0 double, "
        "channel_1 double, sampling_rate int, annotation string, annotation_label string, is_arrhythmia boolean",
    )
    enc = encode_messages(samples)
    keys = [r["key"] for r in enc.orderBy("timestamp").collect()]
    assert keys == [bytearray(b"P9"), None]
    back = decode_messages(enc.select("value")).drop("event_time")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, samples.collect()), key=str)


def test_strict_values(spark):
    """Each value stands alone: (made-up text, amplitude and patient it gives, or the reason it is rejected)."""
    when = '"timestamp": "2026-05-04T10:11:12Z"'
    cases = [
        ('{%s, "patient_id": 123, "channel_0": 1}', (1.0, "123")),
        ('{%s, "patient_id": {"a":1}, "channel_0": "1.5"}', (None, '{"a":1}')),
        ('{%s, "channel_0": "NaN"}', (None, None)),
        ('{%s, "channel_0" : "Infinity"}', (None, None)),
        ('{%s, "channel_0": NaN, "annotation": "N"}', ("nan", None)),
        (' {%s, "channel_0": 2}\r\n', (2.0, None)),
        ("{%s} trailing", "malformed"),
        ("{%s}{%s}", "malformed"),
        ("{%s},{%s}", "malformed"),
        ("{%s}]", "malformed"),
        ("{%s}]}", "malformed"),
        ('{%s}],{"x":1}', "malformed"),
        ('{%s}] {"a":}', "malformed"),
        ('{%s,"x":1},"y":{"z":1}', "malformed"),
        ('{%s, "channel_0": NaN, "note": {"channel_0": "a"}}', ("nan", None)),
        ('{%s, "channel_0": NaN, "note": {"more": {"channel_0": "a"}, "b": 1}}', ("nan", None)),
        ("[{%s}]", "malformed"),
        ("{%s, 'patient_id': 'P1'}", "malformed"),
        ("", "malformed"),
        ("  ", "malformed"),
        ("null", "malformed"),
        ("{}", "bad_timestamp"),
    ]
    rows = [(i, bytearray(text.replace("%s", when).encode())) for i, (text, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "offset bigint, value binary").withColumn("partition", F.lit(0))
    found = {r["offset"]: r["reason"] for r in rejected_messages(df).collect()}
    for r in decode_messages_with_position(df).collect():
        c = r["channel_0"]
        found[r["offset"]] = ("nan" if c is not None and c != c else c, r["patient_id"])
    assert [found[i] for i in range(len(cases))] == [expected for _, expected in cases]
