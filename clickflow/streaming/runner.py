"""Starting and finishing streaming queries.

Jobs take a ``trigger``: ``None`` runs every available input and stops (an
``availableNow`` run, for replays, tests and scheduled catch-up), or a
processing-time interval such as ``"4 seconds"`` for a continuous speed
layer.  Every query has its own checkpoint folder, so a restart resumes from
its committed offsets and state.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickflow import workspace

# Spark's file source skips files a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"

_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_LOCAL_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def _quick_local_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Queries started meanwhile write checkpoints on a local disk without a shell command for each file.

    By default Spark starts several for every file, to look for symbolic links, which takes longer
    than a small micro-batch.  Other file systems, and a manager that the session names, stay as they are."""
    local = workspace.hadoop_fs(spark, checkpoint)[0].getUri().getScheme() == "file"
    if not local or spark.conf.get(_FILE_MANAGER, None):
        yield
        return
    spark.conf.set(_FILE_MANAGER, _LOCAL_MANAGER)
    try:
        yield
    finally:
        spark.conf.unset(_FILE_MANAGER)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    with _quick_local_checkpoints(SparkSession.active(), checkpoint):
        query = writer.start()
        # Sources look up the session's settings while they are set up; after that the query keeps its own.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query


def finish(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for a bounded query to end, without a limit unless one is given; fail loudly on error or timeout."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def run(writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None,
        name: str | None = None) -> StreamingQuery:
    """Start a query over all available input and wait for it to end."""
    return finish(start(writer, checkpoint, None, name), timeout_s)


def checkpoint_run_id(spark, checkpoints: str) -> int:
    """The run id that versions a streaming job's keyed writes.

    Micro-batch ids restart with a new checkpoint, so each checkpoint folder
    gets its own run id: the time of its first start in epoch milliseconds,
    recorded in the folder and read back on every restart."""
    return int(workspace.recorded(spark, f"{checkpoints.rstrip('/')}/run_id", lambda: str(time.time_ns() // 1_000_000)))
