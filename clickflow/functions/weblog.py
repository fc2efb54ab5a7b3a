"""Column expressions for web-log wire lines.

A wire line is seven tab-separated fields: epoch milliseconds, referrer,
action, previous page, visitor, page and product.  It is well formed when,
after removing one line terminator and then all trailing tabs, it splits into
exactly seven fields and field 0 is a signed 64-bit decimal integer written
without spaces.  All expressions here are native Spark expressions, so they
run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000

# Field positions on the wire, in the order the producer writes them.
WIRE_ORDER = ("ts", "referrer", "action", "prevPage", "visitor", "page", "product")
# The legacy reading takes field 4 as the page and field 5 as the visitor.
LEGACY_ORDER = ("ts", "referrer", "action", "prevPage", "page", "visitor", "product")

_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def decode_utf8(value: Column) -> Column:
    """Binary message value to text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the binary value is valid UTF-8 (null for a null value)."""
    return F.is_valid_utf8(value.cast("string"))


def strip_line_terminator(line: Column) -> Column:
    """Remove one trailing ``\\r\\n``, ``\\n`` or ``\\r``.

    Suffix tests and a substring work on Spark's UTF-8 strings directly,
    about three times cheaper than a regular expression."""
    n = F.length(line)
    return (
        F.when(line.endswith("\r\n"), line.substr(F.lit(1), n - 2))
        .when(line.endswith("\n") | line.endswith("\r"), line.substr(F.lit(1), n - 1))
        .otherwise(line)
    )


def split_fields(line: Column) -> Column:
    """Split a line (terminator already removed) into its tab fields, after
    dropping trailing tabs, so an empty last field does not count."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def to_long(text: Column) -> Column:
    """Strict decimal text to bigint, null when not a decimal integer."""
    return F.when(text.rlike(_DECIMAL_INTEGER), text.try_cast("bigint"))


def hour_bucket(ts_ms: Column) -> Column:
    """Epoch milliseconds truncated toward zero to a multiple of one hour."""
    return (ts_ms - ts_ms % F.lit(HOUR_MS)).cast("bigint")


def encode_line(ts: Column, referrer: Column, action: Column, prev_page: Column,
                visitor: Column, page: Column, product: Column) -> Column:
    """Format the seven fields as a wire line without its terminator.

    Nulls become empty fields; ``concat_ws`` alone would skip them and shift
    the remaining fields."""
    parts = [ts.cast("string"), referrer, action, prev_page, visitor, page, product]
    return F.concat_ws("\t", *[F.coalesce(p, F.lit("")) for p in parts])


def provenance_map(topic: Column, partition: Column, from_offset: Column, until_offset: Column) -> Column:
    """The string map of a record's source, keyed as the legacy events carry it."""
    return F.create_map(
        F.lit("topic"), topic,
        F.lit("kafkaPartition"), partition.cast("string"),
        F.lit("fromOffset"), from_offset.cast("string"),
        F.lit("untilOffset"), until_offset.cast("string"),
    )


def flatten_provenance(df, map_col: str = "inputProps"):
    """Promote the provenance map's entries to named columns and drop the map."""
    m = F.col(map_col)
    return df.select(
        *[c for c in df.columns if c != map_col],
        F.try_element_at(m, F.lit("topic")).alias("topic"),
        F.try_element_at(m, F.lit("kafkaPartition")).cast("int").alias("partition"),
        F.try_element_at(m, F.lit("fromOffset")).alias("FromOffset"),
        F.try_element_at(m, F.lit("untilOffset")).alias("UntilOffset"),
    )
