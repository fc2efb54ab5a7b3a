"""Publishing events as web-log lines: to a topic or into text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.functions import weblog
from clickflow.sources.topic import end_offsets


def encode_events(events: DataFrame) -> DataFrame:
    """One wire line per event (visitor before page), without terminator."""
    line = weblog.encode_line(
        F.col("timestamp_hour"), F.col("referrer"), F.col("action"), F.col("prevPage"),
        F.col("visitor"), F.col("page"), F.col("product"),
    )
    return events.select(line.alias("line"))


def publish(lines: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
            mirror_path: str | None = None, mirror_partitions: int = 8) -> None:
    """Publish each line, with a trailing newline, as one message.

    With a broker the write goes through Spark's Kafka sink with
    ``acks=all``, so a message counts as sent only once every in-sync replica
    has it.  Without one the messages are appended to a Parquet topic mirror
    with the Kafka source's columns; partitions are assigned by hashing the
    line, and offsets continue after the partition's last one, in rising order but
    with gaps.  One publisher writes to a mirror at a time."""
    value = F.encode(F.concat(F.col("line"), F.lit("\n")), "UTF-8")
    if bootstrap_servers:
        (
            lines.select(value.alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
        return
    if mirror_path is None:
        raise ValueError("either bootstrap_servers or mirror_path is required")
    partition = F.pmod(F.hash(F.col("line")), F.lit(mirror_partitions)).cast("int")
    last = end_offsets(lines.sparkSession, mirror_path).where(F.col("topic") == topic).select("partition", "next_offset")
    # One row per partition, read before the first new message is written.
    ends = F.broadcast(lines.sparkSession.createDataFrame(last.collect(), "partition int, next_offset bigint"))
    numbered = lines.select("line", partition.alias("partition"), F.monotonically_increasing_id().alias("number")).join(ends, "partition", "left")
    messages = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce("next_offset", F.lit(0)) + F.col("number")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    messages.select(*[f.name for f in schemas.MESSAGE_SCHEMA.fields]).write.mode("append").parquet(mirror_path)


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write lines, each ending in ``\\n``, as text files into ``folder``.

    Spark's commit protocol writes into a staging folder and moves each file
    into place only when its task commits, so a folder watcher never sees a
    partial file."""
    lines.select("line").write.mode("append").option("lineSep", "\n").text(folder)
