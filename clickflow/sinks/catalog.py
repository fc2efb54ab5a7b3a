"""Catalog operations for the serving namespace.

The serving tables are managed Parquet tables in the session catalog, so
dropping one deletes its data.  They are partitioned by the write version and carry their key and clustering order
as table properties.  Writes go through ``KeyedTable`` on the table's
location, so every write is a versioned upsert that SQL sees at once.  Beside each table, the view
``<table>_current`` gives SQL users one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow import schemas
from clickflow.sinks.keyed import KeyedTable

_SERVING_DDL = {
    schemas.STREAM_ACTIVITY: "product STRING, timestamp_hour BIGINT, purchase_count BIGINT, "
                             "add_to_cart_count BIGINT, page_view_count BIGINT",
    schemas.BATCH_ACTIVITY: "product STRING, timestamp_hour BIGINT, purchase_count BIGINT, "
                            "add_to_cart_count BIGINT, page_view_count BIGINT",
    schemas.BATCH_VISITORS: "product STRING, timestamp_hour BIGINT, unique_visitors BIGINT",
}


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def reset_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Drop all tables and views of the namespace, with the data of managed
    tables, or create it if there is none; ``location`` is where new tables go."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(namespace)}" + (f" LOCATION '{location}'" if location else ""))
    if location:
        spark.sql(f"ALTER DATABASE {_ident(namespace)} SET LOCATION '{location}'")
    views = {r["viewName"] for r in spark.sql(f"SHOW VIEWS IN {_ident(namespace)}").collect() if not r["isTemporary"]}
    for name in [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {_ident(namespace)}").collect() if not r["isTemporary"]]:
        spark.sql(f"DROP {'VIEW' if name in views else 'TABLE'} IF EXISTS {_ident(namespace)}.{_ident(name)}")


def create_serving_tables(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Declare the three serving tables and their views of current rows.

    A declared table is kept with its rows.  Each table is partitioned by
    (run_id, batch_id); its key and clustering order are recorded in
    ``TBLPROPERTIES``.  Returns table name to keyed-table path."""
    paths = {}
    for name, columns in _SERVING_DDL.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_ident(namespace)}.{_ident(name)} "
            f"({columns}, run_id BIGINT, batch_id BIGINT) USING parquet PARTITIONED BY (run_id, batch_id) TBLPROPERTIES "
            "('primary_key' = 'product,timestamp_hour', 'clustering_order' = 'timestamp_hour DESC')"
        )
        table = keyed_table(spark, namespace, name)
        table.declare_bulk()
        paths[name] = table.path
        _create_current_view(spark, namespace, name, table)
    return paths


def _create_current_view(spark: SparkSession, namespace: str, name: str, table: KeyedTable) -> None:
    """The view ``<name>_current``: each key's values from the latest version that wrote it."""
    key = ", ".join(_ident(c) for c in table.key)
    written = ", ".join(_ident(c) for c in ["run_id", "batch_id", *table.values])
    values = ", ".join(f"_last.{_ident(c)}" for c in table.values)
    source = f"SELECT {key}, {written} FROM {_ident(namespace)}.{_ident(name)}"
    for folder in filter(None, [table.bulk_path, table.compacted_folder()]):
        source += f" UNION ALL SELECT {key}, {written} FROM parquet.`{folder}`"
    spark.sql(
        f"CREATE OR REPLACE VIEW {_ident(namespace)}.{_ident(name + '_current')} AS SELECT {key}, {values} FROM "
        f"(SELECT {key}, max(struct({written})) AS _last FROM ({source}) GROUP BY {key})"
    )


def keyed_table(spark: SparkSession, namespace: str, name: str) -> KeyedTable:
    """The ``KeyedTable`` behind a declared table, keyed by its properties."""
    full = f"{_ident(namespace)}.{_ident(name)}"
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect() if r["col_name"] == "Location"][0]
    return KeyedTable(spark, location["data_type"], props["primary_key"].split(","), spark.table(full).schema, full)


def compact(spark: SparkSession, namespace: str, name: str, table: KeyedTable | None = None) -> None:
    """Compact a declared table in place; its view reads the merged rows from then on."""
    table = table or keyed_table(spark, namespace, name)
    table.compact()
    _create_current_view(spark, namespace, name, table)


def insert_rows(spark: SparkSession, namespace: str, name: str, rows: list[tuple], run_id: int = 0,
                batch_id: int = 0) -> None:
    """Insert literal rows (key and value columns, in table order) as one versioned write."""
    table = keyed_table(spark, namespace, name)
    columns = [f for f in table.schema.fields if f.name not in ("run_id", "batch_id")]
    df = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns))
    table.upsert(df, run_id=run_id, batch_id=batch_id)


def current(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Current rows of a declared keyed table (last write wins per key)."""
    return keyed_table(spark, namespace, name).current()
