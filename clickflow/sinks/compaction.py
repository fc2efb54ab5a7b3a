"""Merge the small files of an archive's closed hours.

A speed layer adds a file per micro-batch, partition and hour, so an archive
soon consists of very many small files.  Merging writes the rows of a closed
hour's small files into about one file per topic partition and then switches
all readers over in one step (see ``sources.archive_files``).  It only adds files:
streams keep writing, late events of a closed hour stay visible, and a reader
that began earlier finds its files in place.  Replaced files can be deleted by
whoever owns the archive once no such reader is left; ``replaced_files`` lists them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickflow import schemas
from clickflow.functions import timefuncs, weblog
from clickflow.sources import archive_files

SMALL_BYTES = 16 << 20
HOUR_FOLDERS = ["topic", "partition", "timestamp_hour"]


def merge_closed_hours(spark: SparkSession, path: str, as_of, schema: StructType = schemas.LEGACY_ARCHIVE_SCHEMA,
                       small_bytes: int = SMALL_BYTES) -> int:
    """Merge the files under ``small_bytes`` of every hour that ended by
    ``as_of``, where a topic partition has several of them for that hour.

    Returns how many such hours were merged; 0 leaves the archive as it is."""
    version, end = archive_files.newest_version(spark, path), timefuncs.as_of_ms(as_of)
    hours: dict[str, list[tuple[str, str]]] = {}
    for base, listed in archive_files.files(spark, path, version).items():
        for name, size in listed:
            hour = re.search(r"topic=[^/]*/partition=[^/]*/timestamp_hour=(-?\d+)", name)
            if hour and size < small_bytes and int(hour[1]) + weblog.HOUR_MS <= end:
                hours.setdefault(hour[0], []).append((base, name))
    several = [f for found in hours.values() if len(found) > 1 for f in found]
    if not several:
        return 0
    chosen: dict[str, list[str]] = {}
    for base, name in several:
        chosen.setdefault(base, []).append(name)
    merged = f"{archive_files.MERGED}/{version.number + 1:08d}-{uuid.uuid4().hex[:12]}"
    rows = archive_files.read_files(spark, path, schema, chosen)
    rows.hint("rebalance", *HOUR_FOLDERS).write.partitionBy(*HOUR_FOLDERS).parquet(f"{path.rstrip('/')}/{merged}")
    archive_files.commit(spark, path, archive_files.FileVersion(
        version.number + 1, [*version.merged, merged], version.replaced | {archive_files.unit(name) for _, name in several}))
    return sum(len(found) > 1 for found in hours.values())


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files and micro-batch folders that no new reader of the archive uses."""
    return [f"{path.rstrip('/')}/{name}" for name in sorted(archive_files.newest_version(spark, path).replaced)]
