"""Merging an archive's small files changes no row, whoever reads or writes meanwhile."""

from clickflow import schemas, tables, workspace
from clickflow.sinks import compaction
from clickflow.sources import archive as archive_source
from clickflow.sources import archive_files

from .helpers import rows

HOUR = 3_600_000
END = 10 * HOUR


def _write(spark, folder, events):
    # Made-up archive rows for the test.
    frame = spark.createDataFrame([(h * HOUR, "", "x", "", "p", v, "", "t", p, "9", "100") for h, p, v in events], schemas.LEGACY_ARCHIVE_SCHEMA)
    frame.coalesce(1).write.mode("append").partitionBy("topic", "partition", "timestamp_hour").parquet(folder)
    return frame


def _files(spark, folder):
    found = archive_files.files(spark, folder, archive_files.newest_version(spark, folder))
    return sorted(name for listed in found.values() for name, _ in listed)


def test_closed_hours_are_merged_and_late_events_added(spark):
    folder = workspace.new_folder(spark, "small")
    written = _write(spark, folder, [(8, 0, "a"), (9, 0, "b"), (10, 0, "c"), (8, 1, "d")])
    for v in "efe":
        written = written.union(_write(spark, folder, [(8, 0, v), (9, 0, v), (10, 0, v)]))
    before = _files(spark, folder)
    running = archive_source.read_archive(spark, folder)
    assert compaction.merge_closed_hours(spark, folder, END) == 2
    after = _files(spark, folder)
    # Two hours of four files became one file each; the open hour and the hour of one file keep theirs.
    assert len(after) == len(before) - 6
    assert {n for n in before if "=36000000/" in n or "partition=1" in n} == {n for n in after if not n.startswith("_merged")}
    assert rows(archive_source.read_archive(spark, folder)) == rows(written) == rows(running)
    assert compaction.merge_closed_hours(spark, folder, END) == 0 and _files(spark, folder) == after
    written = written.union(_write(spark, folder, [(8, 0, "late"), (7, 3, "")]))
    assert rows(archive_source.read_archive(spark, folder)) == rows(written)
    assert compaction.merge_closed_hours(spark, folder, END) == 1
    assert rows(archive_source.read_archive(spark, folder)) == rows(written)
    assert len(compaction.replaced_files(spark, folder)) == 10
