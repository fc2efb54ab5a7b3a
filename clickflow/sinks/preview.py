"""Previews of tables and streams for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickflow.streaming import runner


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows of ``df``; the scan stops once it has them."""
    return df.limit(n)


def show(df: DataFrame, n: int = 20) -> None:
    """Print at most ``n`` rows on the driver."""
    df.show(n, truncate=False)


def console_stream(stream: DataFrame, checkpoint: str, n: int = 20, trigger: str | None = None) -> StreamingQuery:
    """Print each micro-batch's first ``n`` rows (the console sink)."""
    writer = stream.writeStream.format("console").option("numRows", str(n)).option("truncate", "false")
    return runner.start(writer, checkpoint, trigger)
