"""Parsing of wire lines, including malformed and odd lines."""

from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.functions import weblog
from clickflow.operators import parse

GOOD = "1\tBing\tpurchase\t\tV\tP\tA"

# Made-up lines for the test, covering every way a line can be malformed.
CASES = [
    (GOOD + "\n", True),
    (GOOD + "\r\n", True),
    (GOOD + "\r", True),
    (GOOD, True),
    (GOOD + "\t", True),
    (GOOD + "\t\t\n", True),
    ("1\tBing\tpurchase\t\tV\tP", False),
    (GOOD + "\tx", False),
    ("1\tBing\tpurchase\t\tV\tP\t", False),
    ("1\tBing\tpurchase\t\tV\tP\t\n", False),
    ("x" + GOOD[1:], False),
    (" 1" + GOOD[1:], False),
    ("1 " + GOOD[1:], False),
    ("-1" + GOOD[1:], True),
    ("+7" + GOOD[1:], True),
    ("99999999999999999999" + GOOD[1:], False),
    ("", False),
    (GOOD + "\n\n", True),
]


def _messages(spark, values):
    rows = [(None, v, "weblogs-text", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)


def test_well_formed_lines_parse_and_malformed_drop(spark):
    values = [bytearray(text.encode("utf-8")) for text, _ in CASES] + [None, bytearray(b"1\tB\tpurchase\t\tV\tP\t\xff")]
    msgs = _messages(spark, values)
    parsed = {r["offset"]: r for r in parse.parse_messages(msgs).collect()}
    expected_ok = {i for i, (_, ok) in enumerate(CASES) if ok}
    assert set(parsed) == expected_ok
    bad = {r["offset"] for r in parse.malformed_messages(msgs).collect()}
    assert bad == set(range(len(values))) - expected_ok
    first = parsed[0]
    assert (first["visitor"], first["page"], first["product"]) == ("V", "P", "A")
    assert parsed[13]["ts_ms"] == -1 and parsed[13]["timestamp_hour"] == 0
    assert parsed[14]["ts_ms"] == 7
    # Only one terminator is removed; a second newline stays in the product.
    assert parsed[17]["product"] == "A\n"


def test_legacy_order_swaps_page_and_visitor(spark):
    msgs = _messages(spark, [bytearray((GOOD + "\n").encode())])
    row = parse.parse_messages(msgs, order=weblog.LEGACY_ORDER).first()
    assert (row["page"], row["visitor"]) == ("V", "P")


def test_invalid_utf8_is_replaced_when_decoded(spark):
    msgs = _messages(spark, [bytearray(b"ab\xffcd"), None, bytearray(b"")])
    lines = [r["line"] for r in parse.decode_messages(msgs, ["offset"]).orderBy("offset").collect()]
    assert lines == ["ab�cd", None, ""]


def test_hour_bucket_truncates_toward_zero(spark):
    df = spark.createDataFrame([(3599999,), (3600000,), (-1,), (-3600001,)], "t bigint")
    got = [r[0] for r in df.select(weblog.hour_bucket(F.col("t"))).collect()]
    assert got == [0, 3600000, 0, -3600000]


def test_encode_then_parse_round_trips(spark):
    events = spark.createDataFrame(
        [(1704067200000, "Direct", "page_view", "", "Page-1", "Visitor-1", '"Acme, Inc.",Tea')],
        "timestamp_hour bigint, referrer string, action string, prevPage string, page string, visitor string, product string",
    )
    line = events.select(weblog.encode_line(F.col("timestamp_hour"), F.col("referrer"), F.col("action"),
                                            F.col("prevPage"), F.col("visitor"), F.col("page"),
                                            F.col("product")).alias("line"))
    back = parse.parse_lines(line, "line").first()
    assert (back["visitor"], back["page"], back["product"]) == ("Visitor-1", "Page-1", '"Acme, Inc.",Tea')
