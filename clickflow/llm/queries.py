"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.llm import (decontamination, encoding, line_quality, near_duplicates, packing, quality_rules,
                           token_counts, token_store, toxicity, url_rules, warc, whitening)
from clickflow.tables import load

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
MAX_TOKENS = 4096
SITE_RULES = tuple(url_rules.site_rule(verdict, site) for verdict, site in (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")))


def _held_out(parts: int, part: int) -> Column:
    """Rows that no model learns from, so that its scores can be judged on them."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the one document of each that stays."""
    return near_duplicates.near_duplicates(load(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    documents, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    model = line_quality.train_on(documents, labels.where(~_held_out(3, 1)))
    return line_quality.score(documents, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge(load(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its number of edits."""
    matched = decontamination.with_matches(load(spark, tables_dir, "documents").select("doc_id", "text"), load(spark, tables_dir, "benchmark"))
    return matched.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.item_id", "match.edits")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to shard files and read back as positions and checksums."""
    folder = workspace.new_folder(spark, "tokens")
    token_store.write(load(spark, tables_dir, "documents"), folder, encoding.tokenizer_file(WORD_TOKENIZER))
    return token_store.read(spark, folder, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(load(spark, tables_dir, "documents"), encoding.tokenizer_file(BYTE_TOKENIZER))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages their URLs allow or block."""
    return url_rules.judge(load(spark, tables_dir, "pages"), SITE_RULES)


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str):
    """The toxicity model, learned from three quarters of the labels."""
    return toxicity.train_on(documents, load(spark, tables_dir, "labels").where(~_held_out(4, 2)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = load(spark, tables_dir, "documents")
    scored = toxicity.score(documents, toxicity_model(spark, documents, tables_dir))
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC files and read back."""
    folder = workspace.new_folder(spark, "warc")
    warc.write(load(spark, tables_dir, "pages"), folder)
    return warc.read(spark, folder, with_html=False)


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.with_token_counts(load(spark, tables_dir, "documents"), encoding.tokenizer_file(PIECE_TOKENIZER))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of every embedding, one row each."""
    embeddings = load(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(embeddings)
    explained = F.lit([float(e) for e in model.explained] if model else []).cast("array<double>")
    return (whitening.apply(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error")))
