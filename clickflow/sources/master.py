"""Product and referrer master lists as dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def master_rows(products: DataFrame, referrers: DataFrame) -> DataFrame:
    """Both lists as (list, line_no, line) rows, lines exactly as stored:
    duplicates, empty lines, case and Unicode form kept, never split."""
    return products.select(F.lit("products").alias("list"), "line_no", "line").unionByName(
        referrers.select(F.lit("referrers").alias("list"), "line_no", "line")
    )


def read_list_file(spark: SparkSession, path: str) -> DataFrame:
    """A master list text file as (line_no, line) rows.

    The file is read whole so lines keep their 1-based numbers; master lists
    are small dimension files, a few hundred lines."""
    whole = spark.read.text(path, wholetext=True)
    parts = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = whole.select(F.posexplode(lines).alias("pos", "line"))
    return exploded.select(
        (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line")
    )
