"""From raw documents to packed training sequences, in five stages.

Every stage works on what the one before it kept.  ``run`` writes each stage's result as Parquet and reads it
again, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.llm import decontamination, encoding, extra_columns, line_dedup, near_duplicates, packing, queries, toxicity
from clickflow.tables import load

SIMILARITY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    held = extra_columns.set_aside(docs)
    scored = toxicity.score(held, queries.toxicity_model(spark, docs, sf_dir), keep=tuple(held.columns))
    return extra_columns.restore(scored.where(F.col("toxicity") < toxicity.THRESHOLD), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    left = line_dedup.remove_repeated_lines(extra_columns.set_aside(docs))
    return extra_columns.restore(left, docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by doc_id and text, as a doc_id can stand for several texts; of equal rows one stays.
    """
    keyed = extra_columns.set_aside(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "text"), SIMILARITY_PERCENT)
    stays = (groups.select(F.col("doc_id").alias("row"), "component_id").join(keyed.select("row", "doc_id").distinct(), "row")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row"))
    return extra_columns.restore(keyed.join(stays, "row", "left_semi").dropDuplicates(["row"]), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.with_matches(extra_columns.set_aside(docs), load(spark, sf_dir, "benchmark"))
    return extra_columns.restore(found.where(F.size("matches") == 0), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(docs, encoding.tokenizer_file(queries.BYTE_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = workspace.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
