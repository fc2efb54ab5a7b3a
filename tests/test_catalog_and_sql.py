"""Catalog DDL for the serving namespace, SQL views and small helpers."""

from pyspark.sql import functions as F

from clickflow import tables, workspace
from clickflow.functions import timefuncs, weblog
from clickflow.operators import activity, sql_views
from clickflow.sinks import catalog, preview
from clickflow.sources import archive as archive_source
from clickflow.sources import master

from .helpers import rows

H0 = 1704067200000


def test_serving_namespace_tables_upsert_and_read(spark):
    root = workspace.new_folder(spark, "catalog")
    catalog.reset_namespace(spark, "serving_test", f"{root}/db")
    catalog.create_serving_tables(spark, "serving_test")
    name = "batch_visitors_by_product"
    catalog.insert_rows(spark, "serving_test", name, [("Acme,Tea", H0, 20), ("Zed,Rice", H0, 10)])
    catalog.insert_rows(spark, "serving_test", name, [("Zed,Rice", H0, 11)], batch_id=1)
    expected = {("Acme,Tea", H0, 20), ("Zed,Rice", H0, 11)}
    current = catalog.current(spark, "serving_test", name)
    assert {tuple(r) for r in current.select("product", "timestamp_hour", "unique_visitors").collect()} == expected
    assert {tuple(r) for r in spark.sql(f"SELECT * FROM serving_test.{name}_current").collect()} == expected
    catalog.create_serving_tables(spark, "serving_test")
    assert spark.table(f"serving_test.{name}_current").count() == 2
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES serving_test.batch_visitors_by_product").collect()}
    assert props["primary_key"] == "product,timestamp_hour"
    old = catalog.keyed_table(spark, "serving_test", name)
    # A write through the table alone, as a stream does, is seen by SQL at once, and also after a compaction.
    old.upsert(spark.createDataFrame([("New", H0, 5)], "product string, timestamp_hour bigint, unique_visitors bigint"), run_id=1, batch_id=0)
    expected |= {("New", H0, 5)}
    assert {tuple(r) for r in spark.sql(f"SELECT * FROM serving_test.{name}_current").collect()} == expected
    catalog.compact(spark, "serving_test", name, old)
    assert old.delete_merged() > 0
    assert {tuple(r) for r in spark.sql(f"SELECT * FROM serving_test.{name}_current").collect()} == expected
    catalog.reset_namespace(spark, "serving_test", f"{root}/db2")
    assert spark.sql("SHOW TABLES IN serving_test").count() == 0 and not workspace.path_exists(spark, old.path)
    catalog.create_serving_tables(spark, "serving_test")
    assert catalog.current(spark, "serving_test", name).count() == 0
    assert spark.table(f"serving_test.{name}_current").count() == 0


def test_sql_views_equal_dataframe_views(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    assert rows(sql_views.activity_sql(spark, archive)) == rows(activity.activity_by_product(archive))
    assert rows(sql_views.visitors_sql(spark, archive)) == rows(activity.visitors_by_product(archive))
    scored = sql_views.scores_sql(spark, activity.activity_by_product(archive))
    expected = activity.cart_scores(archive).select("product", "timestamp_hour", "score")
    assert rows(scored) == rows(expected)


def test_preview_returns_stored_rows(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    shown = preview.preview(archive, 20).collect()
    assert len(shown) == 20
    stored = set(tuple(r) for r in archive.collect())
    assert all(tuple(r) in stored for r in shown)


def test_provenance_map_round_trip(spark):
    df = spark.createDataFrame([("x", "weblogs-text", 3, 10, 20)], "v string, t string, p int, f bigint, u bigint")
    mapped = df.select("v", weblog.provenance_map(F.col("t"), F.col("p"), F.col("f"), F.col("u")).alias("inputProps"))
    flat = weblog.flatten_provenance(mapped).first()
    assert (flat.topic, flat.partition, flat.FromOffset, flat.UntilOffset) == ("weblogs-text", 3, "10", "20")


def test_time_helpers(spark):
    df = spark.createDataFrame([(H0,)], "t bigint")
    r = df.select(timefuncs.epoch_ms_to_text(F.col("t")).alias("txt"),
                  timefuncs.bucket_age_seconds(F.col("t"), H0 + 21600000).alias("age")).first()
    assert r.txt == "2024-01-01 00:00:00" and r.age == 21600
    assert timefuncs.as_of_ms("2024-01-01T00:00:00Z") == H0


def test_master_list_file_keeps_lines(spark):
    folder = workspace.new_folder(spark, "list-file")
    # Made-up master list lines for the test: a quoted comma, a duplicate and an empty line.
    text = ['"Acme, Inc.",Tea', "Zed,Café", "Zed,Café", ""]
    # The text writer ends the file with a newline after the last (empty) line.
    spark.createDataFrame([("\n".join(text),)], "value string").coalesce(1).write.text(folder)
    got = [(r.line_no, r.line) for r in master.read_list_file(spark, folder).orderBy("line_no").collect()]
    assert got == [(i + 1, t) for i, t in enumerate(text)]


def test_unknown_products_compare_exactly(spark):
    from clickflow import schemas
    from clickflow.plans import archive_views

    folder = workspace.new_folder(spark, "tables")
    # Made-up master list and events for the test: case and trailing-space variants are unknown.
    spark.createDataFrame([(1, "Acme,Tea"), (2, "Acme,Tea")], schemas.MASTER_LIST_SCHEMA).write.parquet(
        f"{folder}/product_list.parquet")
    spark.createDataFrame([(1, "Direct")], schemas.MASTER_LIST_SCHEMA).write.parquet(f"{folder}/referrer_list.parquet")
    events = [(H0, "Direct", "page_view", "", "p", "v", prod, "weblogs-text", 0, "0", "1")
              for prod in ["Acme,Tea", "acme,tea", "Acme,Tea ", "Acme,Tea"]]
    spark.createDataFrame(events, schemas.LEGACY_ARCHIVE_SCHEMA).write.parquet(f"{folder}/weblog_archive.parquet")
    got = {r.product: r.events for r in archive_views.unknown_products(spark, folder).collect()}
    assert got == {"acme,tea": 1, "Acme,Tea ": 1}
    known = {r.referrer: (r.page_view_count, r.known) for r in archive_views.referrer_activity(spark, folder).collect()}
    assert known == {"Direct": (4, True)}


def test_sql_sees_a_history_of_many_versions_without_a_partition_for_each(spark):
    catalog.reset_namespace(spark, "history_test", f"{workspace.new_folder(spark, 'history')}/db")
    catalog.create_serving_tables(spark, "history_test")
    name = "batch_visitors_by_product"
    assert spark.table(f"history_test.{name}_current").count() == 0
    table = catalog.keyed_table(spark, "history_test", name)
    schema = "product string, timestamp_hour bigint, unique_visitors bigint, run_id bigint, batch_id bigint"
    table.upsert(spark.createDataFrame([("A", H0, b, 0, b) for b in range(9)] + [("B", H0, 1, 0, 3)], schema))
    assert {tuple(r) for r in spark.sql(f"SELECT * FROM history_test.{name}_current").collect()} == {("A", H0, 8), ("B", H0, 1)}
    assert spark.sql(f"SHOW PARTITIONS history_test.{name}").count() == 0
    catalog.reset_namespace(spark, "history_test")
    assert not workspace.path_exists(spark, table.path)
