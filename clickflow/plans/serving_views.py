"""Reads, joins and writes of the keyed serving tables.

``counter_writes`` is the write history of the three serving tables: every
row written, with its target table and the (run id, micro-batch id) version
that wrote it.  Current rows are resolved by last write wins per key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.operators import ranking, serving
from clickflow.plans import batch_layer, stream_views
from clickflow.sinks import catalog, keyed
from clickflow.sources import topic
from clickflow.streaming import speed_layer

VISITOR_VALUES = ["unique_visitors"]
ALL_VALUES = schemas.ACTIVITY_COUNTERS + VISITOR_VALUES


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "counter_writes")


def serving_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of every serving table, with the version that wrote them."""
    return serving.current_all(_history(spark, tables_dir)).select(
        "target", *schemas.SERVING_KEY, *ALL_VALUES, "run_id", "batch_id"
    )


def serving_lookup(spark: SparkSession, tables_dir: str, product: str | None = None,
                   product_line_no: int | None = 17) -> DataFrame:
    """Keys of the current batch activity table, optionally for one product.

    ``product`` names it directly; otherwise ``product_line_no`` picks that
    line of the product master list, resolved inside the plan as a scalar
    subquery; with neither, every current key is returned."""
    current = serving.current_table(_history(spark, tables_dir), schemas.BATCH_ACTIVITY)
    if product is not None:
        current = current.where(F.col("product") == F.lit(product))
    elif product_line_no is not None:
        products = tables.load(spark, tables_dir, "product_list")
        chosen = products.where(F.col("line_no") == F.lit(product_line_no)).select(F.max("line"))
        current = current.where(F.col("product") == chosen.scalar())
    return current.select(*schemas.SERVING_KEY)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current speed-layer rows of each product, newest hour first."""
    current = serving.current_table(_history(spark, tables_dir), schemas.STREAM_ACTIVITY)
    return ranking.newest_first(current.select(*schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS))


def speed_batch_join_full_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's speed and batch rows side by side, for keys in both."""
    speed, batch = serving.speed_and_batch(_history(spark, tables_dir))
    return serving.join_full_key(speed, batch)


def serving_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speed row paired with every batch row of the same product."""
    speed, batch = serving.speed_and_batch(_history(spark, tables_dir))
    return serving.join_on_product(speed, batch)


def merged_serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key of either view, the batch row winning."""
    speed, batch = serving.speed_and_batch(_history(spark, tables_dir))
    return serving.merge_views(speed, batch)


def speed_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose speed totals disagree with the batch recomputation."""
    speed, batch = serving.speed_and_batch(_history(spark, tables_dir))
    return serving.disagreements(speed, batch)


def _target_schema(target: str):
    return keyed.VISITORS_TABLE_SCHEMA if target == schemas.BATCH_VISITORS else keyed.ACTIVITY_TABLE_SCHEMA


def _stretches(writes: DataFrame, parts: int) -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """The first and last version of each of ``parts`` stretches of a write history, in order.

    The driver sorts the versions alone, as two columns of numbers."""
    run, batch = (c.to_numpy() for c in writes.select("run_id", "batch_id").distinct().toArrow().columns)
    order = np.lexsort((batch, run))
    size = -(-len(order) // parts) or 1
    ends = [(order[i], order[min(i + size, len(order)) - 1]) for i in range(0, len(order), size)]
    return [((int(run[a]), int(batch[a])), (int(run[b]), int(batch[b]))) for a, b in ends]


def replay_writes(table: keyed.KeyedTable, writes: DataFrame, parts: int = 3, compact: bool = False) -> None:
    """Apply recorded writes to a table in the order of their versions, each
    stretch after the first together with the last write before it once more.

    A repeated write replaces its own version with the same rows, so it
    changes nothing.  With ``compact`` the table is compacted after every stretch but the last, while
    writes still follow."""
    version, repeated = F.struct("run_id", "batch_id"), None
    stretches = _stretches(writes, parts)
    for stretch in stretches:
        first, last = (F.struct(F.lit(r).cast("bigint").alias("run_id"), F.lit(b).cast("bigint").alias("batch_id")) for r, b in (repeated or stretch[0], stretch[1]))
        table.upsert(writes.where(version.between(first, last)))
        repeated = stretch[1]
        if compact and stretch is not stretches[-1]:
            table.compact()
            table.delete_merged()


def _replay_into(spark: SparkSession, history: DataFrame, root: str, targets: list[str], compact: bool = False) -> None:
    """Apply every recorded write of ``targets`` to keyed tables under ``root``."""
    for target in targets:
        table = keyed.serving_table(spark, root, target, _target_schema(target))
        replay_writes(table, history.where(F.col("target") == F.lit(target)), compact=compact)


def _read_tables(spark: SparkSession, root: str, targets: list[str]) -> DataFrame:
    out = None
    for target in targets:
        current = keyed.serving_table(spark, root, target, _target_schema(target)).current()
        for c in ALL_VALUES:
            if c not in current.columns:
                current = current.withColumn(c, F.lit(None).cast("bigint"))
        current = current.select(F.lit(target).alias("target"), *schemas.SERVING_KEY, *ALL_VALUES, "run_id", "batch_id")
        out = current if out is None else out.unionByName(current)
    return out


def stream_upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the speed layer's recorded micro-batch writes to a keyed table and
    read it back: one row per key from the greatest (run_id, batch_id)."""
    root = workspace.new_folder(spark, "stream-upsert")
    history = _history(spark, tables_dir)
    _replay_into(spark, history, root, [schemas.STREAM_ACTIVITY])
    table = keyed.serving_table(spark, root, schemas.STREAM_ACTIVITY, keyed.ACTIVITY_TABLE_SCHEMA)
    return table.current().select(*schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS, "run_id", "batch_id")


def batch_upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the recorded batch runs to both batch tables and read them back."""
    root = workspace.new_folder(spark, "batch-upsert")
    targets = [schemas.BATCH_ACTIVITY, schemas.BATCH_VISITORS]
    _replay_into(spark, _history(spark, tables_dir), root, targets)
    return _read_tables(spark, root, targets).select("target", *schemas.SERVING_KEY, *ALL_VALUES)


def serving_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact each serving table's accumulated writes into its current rows,
    written as the base of a new table location, and read them back there."""
    history = _history(spark, tables_dir)
    compacted = workspace.new_folder(spark, "serving-compacted")
    targets = [schemas.STREAM_ACTIVITY, schemas.BATCH_ACTIVITY, schemas.BATCH_VISITORS]
    for target in targets:
        table = keyed.serving_table(spark, compacted, target, _target_schema(target))
        rows = history.where(F.col("target") == F.lit(target))
        table.write_base(serving.current_rows(rows, schemas.SERVING_KEY, table.values))
    return _read_tables(spark, compacted, targets)


ALL_TARGETS = [schemas.STREAM_ACTIVITY, schemas.BATCH_ACTIVITY, schemas.BATCH_VISITORS]


def serving_live_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all recorded writes in order, compacting each table in place while
    writes still follow, and read the tables."""
    root = workspace.new_folder(spark, "serving-live")
    _replay_into(spark, _history(spark, tables_dir), root, ALL_TARGETS, compact=True)
    return _read_tables(spark, root, ALL_TARGETS)


# Complete totals of a product hour: the archive's counts plus what arrived since.
COMPLETE_TOTALS = """
SELECT product, timestamp_hour,
       coalesce(b.purchase_count, 0) + coalesce(s.purchase_count, 0) AS purchase_count,
       coalesce(b.add_to_cart_count, 0) + coalesce(s.add_to_cart_count, 0) AS add_to_cart_count,
       coalesce(b.page_view_count, 0) + coalesce(s.page_view_count, 0) AS page_view_count,
       unique_visitors
FROM {namespace}.batch_activity_by_product_current b
FULL OUTER JOIN {namespace}.stream_activity_by_product_current s USING (product, timestamp_hour)
FULL OUTER JOIN {namespace}.batch_visitors_by_product_current v USING (product, timestamp_hour)
"""


def serving_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the serving tables with their data, declare them again, refill them
    from the archive and the topic, and read complete totals in SQL."""
    root = workspace.new_folder(spark, "rebuild")
    namespace = "serving_" + root[-12:]
    catalog.reset_namespace(spark, namespace, f"{root}/tables")
    catalog.create_serving_tables(spark, namespace)
    history = _history(spark, tables_dir)
    for target in ALL_TARGETS:
        catalog.keyed_table(spark, namespace, target).upsert(history.where(F.col("target") == target))
    catalog.reset_namespace(spark, namespace, f"{root}/tables")
    catalog.create_serving_tables(spark, namespace)

    batch_layer.run_from_archive(spark, tables.table_path(tables_dir, "weblog_archive"), batch_layer.BatchOutputs(None, namespace=namespace))
    messages = topic.with_start_offsets(stream_views.message_stream(spark, tables_dir), stream_views.resume_starts(spark, tables_dir))
    paths = speed_layer.SpeedLayerPaths(f"{root}/archive", f"{root}/logs", f"{root}/checkpoints")
    speed_layer.run_speed_layer(spark, messages, paths, table=catalog.keyed_table(spark, namespace, schemas.STREAM_ACTIVITY))
    return spark.sql(COMPLETE_TOTALS.format(namespace=namespace))


# Reference SQL (DuckDB, input tables registered as views by name).

_CURRENT_SQL = """
SELECT target, product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count,
       unique_visitors, run_id, batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY target, product, timestamp_hour
        ORDER BY run_id DESC, batch_id DESC, purchase_count DESC NULLS LAST, add_to_cart_count DESC NULLS LAST,
                 page_view_count DESC NULLS LAST, unique_visitors DESC NULLS LAST) AS _pick
    FROM counter_writes
) WHERE _pick = 1
"""

SERVING_SCAN_SQL = """
SELECT target, product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count,
       unique_visitors, run_id, batch_id FROM (""" + _CURRENT_SQL + ")"

_SPEED_SQL = "(SELECT * FROM (" + _CURRENT_SQL + ") WHERE target = 'stream_activity_by_product')"
_BATCH_SQL = "(SELECT * FROM (" + _CURRENT_SQL + ") WHERE target = 'batch_activity_by_product')"

SERVING_LOOKUP_SQL = """
SELECT product, timestamp_hour FROM """ + _BATCH_SQL + """
WHERE product = (SELECT line FROM product_list WHERE line_no = 17)
"""

PRODUCT_HISTORY_SQL = """
SELECT product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count,
       row_number() OVER (PARTITION BY product ORDER BY timestamp_hour DESC)::INTEGER AS position
FROM """ + _SPEED_SQL

SPEED_BATCH_JOIN_FULL_KEY_SQL = """
SELECT s.product, s.timestamp_hour,
       s.purchase_count AS speed_purchase_count, s.add_to_cart_count AS speed_add_to_cart_count,
       s.page_view_count AS speed_page_view_count,
       b.purchase_count AS batch_purchase_count, b.add_to_cart_count AS batch_add_to_cart_count,
       b.page_view_count AS batch_page_view_count
FROM """ + _SPEED_SQL + " s JOIN " + _BATCH_SQL + """ b
  ON s.product = b.product AND s.timestamp_hour = b.timestamp_hour
"""

SERVING_READ_SQL = """
SELECT s.product, s.timestamp_hour AS speed_timestamp_hour,
       s.purchase_count AS speed_purchase_count, s.add_to_cart_count AS speed_add_to_cart_count,
       s.page_view_count AS speed_page_view_count, b.timestamp_hour AS batch_timestamp_hour,
       b.purchase_count AS batch_purchase_count, b.add_to_cart_count AS batch_add_to_cart_count,
       b.page_view_count AS batch_page_view_count
FROM """ + _SPEED_SQL + " s JOIN " + _BATCH_SQL + " b ON s.product = b.product"

MERGED_SERVING_VIEW_SQL = """
SELECT coalesce(b.product, s.product) AS product, coalesce(b.timestamp_hour, s.timestamp_hour) AS timestamp_hour,
       CASE WHEN b.product IS NOT NULL THEN b.purchase_count ELSE s.purchase_count END AS purchase_count,
       CASE WHEN b.product IS NOT NULL THEN b.add_to_cart_count ELSE s.add_to_cart_count END AS add_to_cart_count,
       CASE WHEN b.product IS NOT NULL THEN b.page_view_count ELSE s.page_view_count END AS page_view_count,
       CASE WHEN b.product IS NOT NULL THEN 'batch' ELSE 'speed' END AS source
FROM """ + _SPEED_SQL + " s FULL OUTER JOIN " + _BATCH_SQL + """ b
  ON s.product = b.product AND s.timestamp_hour = b.timestamp_hour
"""

SPEED_BATCH_RECONCILE_SQL = "SELECT * FROM (" + SPEED_BATCH_JOIN_FULL_KEY_SQL + """) WHERE
    speed_purchase_count IS DISTINCT FROM batch_purchase_count
 OR speed_add_to_cart_count IS DISTINCT FROM batch_add_to_cart_count
 OR speed_page_view_count IS DISTINCT FROM batch_page_view_count
"""

STREAM_UPSERT_SINK_SQL = """
SELECT product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count, run_id, batch_id
FROM """ + _SPEED_SQL

BATCH_UPSERT_SINK_SQL = """
SELECT target, product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count, unique_visitors
FROM (""" + _CURRENT_SQL + ") WHERE target IN ('batch_activity_by_product', 'batch_visitors_by_product')"

SERVING_COMPACTION_SQL = SERVING_SCAN_SQL

SERVING_LIVE_COMPACTION_SQL = SERVING_SCAN_SQL

SERVING_REBUILD_SQL = """
SELECT product, timestamp_hour,
       coalesce(b.purchase_count, 0) + coalesce(s.purchase_count, 0) AS purchase_count,
       coalesce(b.add_to_cart_count, 0) + coalesce(s.add_to_cart_count, 0) AS add_to_cart_count,
       coalesce(b.page_view_count, 0) + coalesce(s.page_view_count, 0) AS page_view_count, b.unique_visitors
FROM (""" + batch_layer.BATCH_FULL_RECOMPUTE_SQL + ") b FULL OUTER JOIN (" + stream_views.SPEED_LAYER_SQL + ") s USING (product, timestamp_hour)"
