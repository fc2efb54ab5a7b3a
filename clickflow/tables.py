"""Load the named input tables from a folder that holds one Parquet per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow import schemas

_DECLARED: dict[str, StructType] = {
    "weblog_messages": schemas.MESSAGE_SCHEMA,
    "weblog_archive": schemas.LEGACY_ARCHIVE_SCHEMA,
    "speed_batches": schemas.BATCH_LOG_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "counter_writes": schemas.COUNTER_WRITES_SCHEMA,
    "product_list": schemas.MASTER_LIST_SCHEMA,
    "referrer_list": schemas.MASTER_LIST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))
