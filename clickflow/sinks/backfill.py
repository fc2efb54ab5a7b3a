"""Load past log files into an archive, each content once.

A load first records which files it takes and which are copies of others.  It then writes
their events and rejected lines into folders with its number, and last of all marks itself as
finished.  Readers skip unfinished loads.  A load that broke off is
repeated from its recorded list and replaces what it had written.

    files/load=<n>                          every file seen, with the file it copies
    events/timestamp_hour=<h>/load=<n>      the events
    rejected/load=<n>                       malformed lines, each with a reason
    _loads                                  the finished loads
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.operators import parse

FILES_SCHEMA = "file_name string, modified_at timestamp, content string, copy_of string, load int"
EVENTS_SCHEMA = ("line_id long, file_name string, line_number int, ts_ms long, timestamp_hour long, referrer string, action string, "
                 "prevPage string, page string, visitor string, product string, load int")
REJECTED_SCHEMA = "line_id long, file_name string, line_number int, line string, reason string, load int"
LINE = ["line_id", "file_name", "line_number"]


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """What all finished loads wrote to one of the folders."""
    finished, _ = workspace.newest_list(spark, f"{root}/_loads")
    nothing = spark.createDataFrame([], schema)
    if not finished:
        return nothing
    return spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("load") <= finished).select(*nothing.columns)


def loaded_events(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "events", EVENTS_SCHEMA)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "rejected", REJECTED_SCHEMA)


def known_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file seen so far; ``copy_of`` names the loaded file that a skipped one repeats."""
    return _read(spark, root, "files", FILES_SCHEMA)


def file_contents(lines: DataFrame) -> DataFrame:
    """One row per file with a 128-bit sum over its numbered lines, equal for files that hold the same lines equally often.

    Sums need no order, so a file of any size is summed up in parts."""
    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), "line_number", F.col("line").isNull(), "line").cast("decimal(20,0)")).cast("string")

    return lines.groupBy("file_name").agg(
        F.min("modified_at").alias("modified_at"), F.concat_ws("/", F.count(F.lit(1)).cast("string"), total(1), total(2)).alias("content"))


def _new_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    known = known_files(spark, root)
    new = file_contents(lines).join(known, "file_name", "left_anti")
    # Files loaded before come first, then the oldest.
    offers = known.where("copy_of IS NULL").withColumn("later", F.lit(False)).unionByName(new.withColumn("later", F.lit(True)), allowMissingColumns=True)
    first = offers.groupBy("content").agg(F.min(F.struct("later", "modified_at", "file_name")).alias("first"))
    return new.join(first, "content").select(
        "file_name", "modified_at", "content", F.when(F.col("first.file_name") != F.col("file_name"), F.col("first.file_name")).alias("copy_of"))


def load_files(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Add the files in ``lines`` that ``root`` has not seen yet.  One load runs at a time.

    ``lines`` has ``line_id, file_name, modified_at, line_number, line``."""
    load = workspace.newest_list(spark, f"{root}/_loads")[0] + 1
    listed = f"{root}/files/load={load}"
    if not workspace.path_exists(spark, f"{listed}/_SUCCESS"):
        _new_files(spark, lines, root).write.mode("overwrite").parquet(listed)
    originals = spark.read.schema(FILES_SCHEMA).parquet(listed).where("copy_of IS NULL").select("file_name")
    taken = lines.join(originals, "file_name", "left_semi")
    events = parse.parse_lines(taken, keep=LINE, strip_terminator=False).withColumn("load", F.lit(load))
    (events.hint("rebalance", "timestamp_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("timestamp_hour", "load").parquet(f"{root}/events"))
    parse.rejected_lines(taken, LINE).write.mode("overwrite").parquet(f"{root}/rejected/load={load}")
    workspace.add_list(spark, f"{root}/_loads", load, "{}")
