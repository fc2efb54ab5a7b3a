"""Reading the web-log topic as a stream.

With a broker the source is Spark's Kafka source.  Without one, a folder of
Parquet files with the Kafka source's columns stands in for the topic (a
"topic mirror"): it is streamed with the file source, and start offsets are
applied as a filter.
"""

from __future__ import annotations

import functools
import json
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas, workspace
from clickflow.operators import parse

TOPICS = ("weblogs-text", "weblogs-mobile")


def read_topic(spark: SparkSession, *, mirror_path: str | None = None, bootstrap_servers: str | None = None,
               topics: tuple[str, ...] | list[str] = TOPICS, starting_offsets: str | None = None,
               partitions: dict[str, list[int]] | None = None, max_offsets_per_trigger: int | None = None,
               max_files_per_trigger: int | None = None, min_partitions: int | None = None,
               start_record: str | None = None) -> DataFrame:
    """A streaming DataFrame of messages with the Kafka source's columns.

    ``starting_offsets`` is ``earliest`` by default, ``latest``, or Kafka's
    JSON form (per topic and partition; -2 means earliest).  A broker takes it
    on a query's first start only.  A mirror's latest positions are looked up here, so
    a query that will restart names a file for them in ``start_record``: later starts then read
    on from the first one's positions.  ``partitions`` lists the
    partition numbers to read of each topic, which is how several readers
    split the topics between them."""
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("startingOffsets", starting_offsets or "earliest")
            .option("failOnDataLoss", "true")
        )
        if partitions is not None:
            reader = reader.option("assign", json.dumps(partitions))
        else:
            reader = reader.option("subscribe", ",".join(topics))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    if mirror_path is None:
        raise ValueError("either bootstrap_servers or mirror_path is required")
    stream = _mirror_stream(spark, mirror_path, max_files_per_trigger)
    if partitions is None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    else:
        assigned = [(F.col("topic") == t) & F.col("partition").isin(p) for t, p in partitions.items()]
        stream = stream.where(functools.reduce(operator.or_, assigned, F.lit(False)))
    if starting_offsets == "latest":
        def latest() -> str:
            return starting_offsets_json(end_offsets(spark, mirror_path), topics)

        starting_offsets = workspace.recorded(spark, start_record, latest) if start_record else latest()
    if starting_offsets and starting_offsets != "earliest":
        stream = _apply_start_json(spark, stream, json.loads(starting_offsets))
    return stream


def end_offsets(spark: SparkSession, mirror_path: str) -> DataFrame:
    """Per topic partition of a mirror, the offset that its next message gets."""
    if not workspace.path_exists(spark, mirror_path):
        return spark.createDataFrame([], "topic string, partition int, next_offset bigint")
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(mirror_path)
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def _mirror_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA).option("maxFileAge", "36500d")  # skip no old file
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if workspace.is_file(spark, path):
        # The file source watches folders; a single file is its folder
        # filtered to that file name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _apply_start_json(spark: SparkSession, stream: DataFrame, offsets: dict) -> DataFrame:
    rows = [(t, int(p), int(o)) for t, parts in offsets.items() for p, o in parts.items() if int(o) >= 0]
    starts = spark.createDataFrame(rows, "topic string, partition int, next_offset bigint")
    return with_start_offsets(stream, starts)


def freeze_starts(spark: SparkSession, starts: DataFrame) -> DataFrame:
    """Compute a start-offset table once and keep it as a local relation.

    The static side of a stream-static join is re-planned every micro-batch;
    frozen, the archive is scanned once at start instead of once per batch.
    The table has one row per topic partition, so it is small by
    construction, like Kafka's ``startingOffsets`` JSON built from it."""
    rows = starts.select("topic", "partition", "next_offset").collect()
    return spark.createDataFrame(rows, "topic string, partition int, next_offset bigint")


def with_start_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's start offset; partitions
    without a start offset are read from the earliest message.

    ``starts`` has one row per topic partition, so it is broadcast: the join
    never shuffles the message stream."""
    s = starts.select("topic", "partition", F.col("next_offset").alias("_start"))
    joined = messages.join(F.broadcast(s), on=["topic", "partition"], how="left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")


def starting_offsets_json(starts: DataFrame, topics: tuple[str, ...] | list[str] = TOPICS,
                          known_partitions: dict[str, list[int]] | None = None) -> str:
    """Kafka's ``startingOffsets`` JSON from a start-offset table.

    The table has one row per topic partition, so collecting it is bounded by
    the partition count.  Spark's Kafka source wants every partition of the
    subscribed topics in this JSON, so pass them all in ``known_partitions``:
    those absent from the table start at the earliest offset (-2).  With no
    partition at all, as before the first archive, it is ``earliest``."""
    spec: dict[str, dict[str, int]] = {t: {} for t in topics}
    for row in starts.where(F.col("topic").isin(list(topics))).collect():
        spec[row["topic"]][str(row["partition"])] = int(row["next_offset"])
    for topic, parts in (known_partitions or {}).items():
        for p in parts:
            spec.setdefault(topic, {}).setdefault(str(p), -2)
    spec = {t: p for t, p in spec.items() if p}
    return json.dumps(spec) if spec else "earliest"


def decoded(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Copy ``columns`` and decode the value to text (``line``)."""
    return parse.decode_messages(stream, columns)


def union_topics(streams: list[DataFrame]) -> DataFrame:
    """Merge several message streams into one, keeping every row."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def partition_counts(messages: DataFrame, topics: tuple[str, ...] | list[str] = TOPICS) -> dict[str, int]:
    """Number of partitions of each topic in a batch of messages: one more than the highest seen."""
    known = messages.where(F.col("topic").isin(list(topics)) & F.col("partition").isNotNull())
    highest = known.groupBy("topic").agg(F.max("partition").alias("last"))
    return {r["topic"]: r["last"] + 1 for r in highest.collect()}


def assignments(counts: dict[str, int], readers: int) -> list[dict[str, list[int]]]:
    """What each of ``readers`` readers reads: per topic, its share of the partition numbers.

    Shares continue from topic to topic, so small topics do not all land on
    the first reader.  Readers left without a partition are omitted."""
    shares: list[dict[str, list[int]]] = [{} for _ in range(readers)]
    every = [(topic, p) for topic, n in sorted(counts.items()) for p in range(n)]
    for i, (topic, p) in enumerate(every):
        shares[i % readers].setdefault(topic, []).append(p)
    return [s for s in shares if s]


def parallel_readers(spark: SparkSession, readers: int, counts: dict[str, int], **source) -> DataFrame:
    """Read the topics of ``counts`` (topic to number of partitions) with
    ``readers`` concurrent readers and merge their streams.

    Each reader has an explicit list of partitions: a broker assigns it those,
    a mirror's scan gets it as a pushed filter.  Without any partition, one
    reader reads the whole source."""
    shares = assignments(counts, readers) or [None]
    return union_topics([read_topic(spark, partitions=share, **source) for share in shares])
