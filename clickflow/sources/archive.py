"""Reading the event archive and running SQL directly on Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow import schemas, workspace
from clickflow.functions import weblog
from clickflow.sources import archive_files


def read_archive(spark: SparkSession, path: str, schema: StructType = schemas.LEGACY_ARCHIVE_SCHEMA) -> DataFrame:
    """Read an archive with its declared schema.

    Only an absent path reads as empty (with the declared columns); any other
    read error fails the job.  On a partitioned archive, filters on topic,
    partition or timestamp_hour prune folders.  Where small files were merged,
    each event is read from the merged files or the old ones, never from both."""
    if not workspace.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    version = archive_files.newest_version(spark, path)
    if version.number:
        chosen = {base: [name for name, _ in listed] for base, listed in archive_files.files(spark, path, version).items()}
        return archive_files.read_files(spark, path, schema, chosen)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def numeric_offsets(archive: DataFrame) -> DataFrame:
    """The archive with FromOffset and UntilOffset read as decimal integers
    (bigint), null where the text is not one; other columns unchanged."""
    cols = []
    for name in archive.columns:
        if name in ("FromOffset", "UntilOffset") and dict(archive.dtypes)[name] == "string":
            cols.append(weblog.to_long(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return archive.select(*cols)


def sql_on_path(spark: SparkSession, path: str, where: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run SQL on a folder of files by path, without registering a table."""
    quoted = path.replace("`", "``")
    text = f"SELECT * FROM {fmt}.`{quoted}`"
    if where:
        text += f" WHERE {where}"
    return spark.sql(text)
