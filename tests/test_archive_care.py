"""Loading past log files, undoing replays and erasing visitors.  All events are made up for the tests."""

import datetime as dt

from clickflow import schemas
from clickflow.plans import batch_layer
from clickflow.sinks import backfill, repair


def _lines(spark, files):
    """``files`` as (name, minute, lines)."""
    rows = [(name, dt.datetime(2026, 3, 1, 0, minute), n + 1, line) for name, minute, lines in files for n, line in enumerate(lines)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, file_name string, modified_at timestamp, line_number int, line string")


def _event(ts, visitor="v"):
    return f"{ts}\tDirect\tpurchase\t\t{visitor}\t/p\tx"


def test_each_content_is_loaded_once_over_several_runs(spark, tmp_path):
    root, day = str(tmp_path / "load"), [_event(1), _event(1), "", "time\ta\tb\tc\td\te\tf", "a\tb"]
    first = [("b", 5, day), ("a", 5, day), ("late", 9, day), ("other", 1, day[:4]), ("swapped", 1, [day[0], *day[2:], day[1]])]
    backfill.load_files(spark, _lines(spark, first), root)
    files = {r.file_name: r.copy_of for r in backfill.known_files(spark, root).collect()}
    assert files == {"a": None, "b": "a", "late": "a", "other": None, "swapped": None}
    events = sorted((r.file_name, r.line_number) for r in backfill.loaded_events(spark, root).collect())
    assert events == [("a", 1), ("a", 2), ("other", 1), ("other", 2), ("swapped", 1), ("swapped", 5)]
    reasons = {r.line_number: r.reason for r in backfill.rejected_lines(spark, root).where("file_name = 'a'").collect()}
    assert reasons == {3: "blank line", 4: "the time is not a whole number", 5: "2 fields instead of 7"}

    backfill.load_files(spark, _lines(spark, first), root)
    assert backfill.loaded_events(spark, root).count() == 6 and backfill.known_files(spark, root).count() == 5
    # An older copy of a loaded file is still a copy, and new content is added.
    backfill.load_files(spark, _lines(spark, [*first, ("older", 0, day), ("new", 0, [_event(7)])]), root)
    assert {r.file_name: r.copy_of for r in backfill.known_files(spark, root).where("load = 3").collect()} == {"older": "a", "new": None}
    assert backfill.loaded_events(spark, root).count() == 7


def test_a_load_that_broke_off_is_repeated_and_not_read(spark, tmp_path, monkeypatch):
    root, lines = str(tmp_path / "load"), _lines(spark, [("a", 1, [_event(1), _event(2)])])

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(backfill.workspace, "add_list", fail)
        try:
            backfill.load_files(spark, lines, root)
        except RuntimeError:
            pass
    assert backfill.loaded_events(spark, root).count() == 0
    backfill.load_files(spark, lines, root)
    assert backfill.loaded_events(spark, root).count() == 2


def _archive(spark, rows):
    """``rows`` as (product, hour, visitor, from, until)."""
    return spark.createDataFrame([(h, "Direct", "purchase", "", "", v, p, "t", 0, a, b) for p, h, v, a, b in rows], schemas.LEGACY_ARCHIVE_SCHEMA)


def test_only_provable_replays_lose_copies(spark):
    sent_twice = [("x", 0, "v", "0", "9")] * 2
    replayed = [("x", 0, "v", "10", "12")] * 4 + [("y", 0, "v", "10", "12")]  # five events of two offsets: written three times
    unclear = [("x", 0, "v", a, b) for a, b in (("5", "5"), ("9", "8"), ("a", "b"), ("1", "99999999999999999999"))] * 3
    got = repair.without_replayed_copies(_archive(spark, sent_twice + replayed + unclear).repartition(3))
    assert got.columns == schemas.LEGACY_ARCHIVE_SCHEMA.fieldNames()
    counts = {(r["product"], r.FromOffset): r["count"] for r in got.groupBy("product", "FromOffset").count().collect()}
    assert counts == {("x", "0"): 2, ("x", "10"): 2, ("y", "10"): 1, ("x", "5"): 3, ("x", "9"): 3, ("x", "a"): 3, ("x", "1"): 3}
