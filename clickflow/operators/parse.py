"""Parsing of wire lines into typed activity events.

Works the same on a batch table and on a streaming DataFrame: it is a single
projection and filter, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions import weblog

PARSED_COLUMNS = ["ts_ms", "timestamp_hour", "referrer", "action", "prevPage", "page", "visitor", "product"]


def _field_columns(fields: Column, order: tuple[str, ...]) -> list[Column]:
    ts_ms = weblog.to_long(F.get(fields, 0))
    named = {name: F.get(fields, i) for i, name in enumerate(order) if name != "ts"}
    return [
        ts_ms.alias("ts_ms"),
        named["referrer"].alias("referrer"),
        named["action"].alias("action"),
        named["prevPage"].alias("prevPage"),
        named["page"].alias("page"),
        named["visitor"].alias("visitor"),
        named["product"].alias("product"),
    ]


def parse_lines(df: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                order: tuple[str, ...] = weblog.WIRE_ORDER, strip_terminator: bool = True) -> DataFrame:
    """Parse a text column of wire lines; malformed lines are dropped.

    ``keep`` lists input columns carried through (such as topic, partition and
    offset).  ``order`` selects the field order: the producer's (visitor is
    field 4, page field 5) or the legacy swapped reading.

    Each line becomes zero or one event through an ``explode`` of an optional
    one-element array.  Unlike a filter, the generator is not pushed below
    the split, so every line is split exactly once."""
    keep = keep or []
    line = F.col(line_col)
    if strip_terminator:
        line = weblog.strip_line_terminator(line)
    split = df.select(*keep, weblog.split_fields(line).alias("_fields"))
    fields = F.col("_fields")
    event = F.struct(*_field_columns(fields, order))
    well_formed = (F.size(fields) == 7) & weblog.to_long(F.get(fields, 0)).isNotNull()
    exploded = split.select(*keep, F.explode(F.when(well_formed, F.array(event))).alias("_e"))
    return exploded.select(
        *keep,
        F.col("_e.ts_ms").alias("ts_ms"),
        weblog.hour_bucket(F.col("_e.ts_ms")).alias("timestamp_hour"),
        *[F.col(f"_e.{c}").alias(c) for c in ["referrer", "action", "prevPage", "page", "visitor", "product"]],
    )


def rejected_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """The log lines that ``parse_lines`` drops, with ``keep``, the ``line`` and the ``reason``."""
    split = lines.select(*keep, "line", weblog.split_fields(F.col("line")).alias("_fields"))
    fields = F.col("_fields")
    reason = (F.when(F.coalesce(F.trim("line"), F.lit("")) == "", "blank line")
              .when(F.size(fields) != 7, F.concat(F.size(fields).cast("string"), F.lit(" fields instead of 7")))
              .when(weblog.to_long(F.get(fields, 0)).isNull(), "the time is not a whole number"))
    return split.select(*keep, "line", F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"))


def parse_messages(messages: DataFrame, order: tuple[str, ...] = weblog.WIRE_ORDER,
                   keep: list[str] | None = None) -> DataFrame:
    """Typed events from topic messages: one row per well-formed message.

    A value that is null or not valid UTF-8 is malformed.  Source columns in
    ``keep`` (default topic, partition, offset) are carried through."""
    keep = ["topic", "partition", "offset"] if keep is None else keep
    valid = messages.where(F.col("value").isNotNull() & weblog.is_utf8(F.col("value")))
    lines = valid.select(*keep, F.col("value").cast("string").alias("_line"))
    return parse_lines(lines, "_line", keep=keep, order=order)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """The messages that ``parse_messages`` drops, with their decoded text.

    Together with the parsed events this partitions the input: every message
    is in exactly one of the two results.  As in parsing, each message is
    split once and kept or dropped by a zero-or-one-row ``explode``."""
    value = F.col("value")
    split = messages.select(
        "topic", "partition", "offset", value,
        weblog.split_fields(weblog.strip_line_terminator(value.cast("string"))).alias("_fields"),
    )
    fields = F.col("_fields")
    well_formed = (
        value.isNotNull() & weblog.is_utf8(value) & (F.size(fields) == 7)
        & weblog.to_long(F.get(fields, 0)).isNotNull()
    )
    dropped = F.when(~F.coalesce(well_formed, F.lit(False)), F.array(weblog.decode_utf8(value)))
    return split.select("topic", "partition", "offset", F.explode(dropped).alias("line"))


def decode_messages(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Copy ``columns`` and add ``line``, the value decoded as UTF-8 text,
    byte for byte, invalid sequences as U+FFFD; a null value stays null."""
    return messages.select(*columns, weblog.decode_utf8(F.col("value")).alias("line"))
