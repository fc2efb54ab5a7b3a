"""Near-duplicate documents: sketches propose links, full shingle sets confirm them.

Documents with equal shingle sets are first reduced to one representative, so
thousands of exact copies cost one row.  Representatives that share a band
share a bucket.  Links are then found in two steps that together lose none:

1. Every member is compared with its bucket's most connected member.  This joins nearly
   all of a large group at the price of a few comparisons per document.
2. Two members of a bucket that are still in different components are compared if their
   sizes and *lone* shingles allow a link.  A lone shingle occurs in no other member of an
   unresolved bucket, so it is missing from every possible partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.llm import components, minhash, text_arrays

SIMILARITY_PERCENT = 85


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_arrays.chunks(batch.column("text")):
            sets = minhash.shingle_sets(data, offsets)
            keys = minhash.band_keys(minhash.sketches(sets))
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([text_arrays.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                bands], ["doc_id", "n_shingles", "print_1", "print_2", "bands"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row, data, offsets in text_arrays.chunks(batch.column("text_a")):
                left = minhash.shingle_sets(data, offsets)
                right, at = [], row
                for _, data_b, offsets_b in text_arrays.chunks(batch.column("text_b").slice(row, len(left))):
                    right += minhash.shingle_sets(data_b, offsets_b)
                for a, b in zip(left, right, strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep[at] = 100 * both >= percent * (len(a) + len(b) - both)
                    at += 1
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))
    return run


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_arrays.chunks(batch.column("text"), 1 << 20):
            sets = minhash.shingle_sets(data, offsets)
            nodes = batch.column("node").slice(row, len(sets)).to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(nodes, [len(s) for s in sets])),
                pa.array(np.concatenate(sets).view(np.int64))], ["node", "shingle"])


def near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents(doc_id, text)``.

    Two documents are linked if their sets of distinct five-word shingles (letters A-Z folded)
    have a Jaccard similarity of at least ``percent`` per cent; ``component_id`` is the
    smallest doc_id reachable over links, and ``kept`` marks that document.
    A link is missed only if none of the bands agree, which happens once in
    a million links at the default similarity and less often above it.

    A null or empty text has no shingles and links with nothing.  Rows with a null doc_id
    come back as their own, kept, without a component.  Repeated rows are copies; rows with
    one doc_id and different texts have the links of all their texts.
    """
    spark = documents.sparkSession
    workspace.ensure_context_checkpoint_dir(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = documents.mapInArrow(
        _signatures, "doc_id long, n_shingles long, print_1 long, print_2 long, bands array<long>").checkpoint()
    same_set = ["n_shingles", "print_1", "print_2"]
    classes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
               .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).checkpoint())

    entries = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = entries.join(shared, "bucket").checkpoint()
    texts = documents.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node", "left_semi").checkpoint()

    degree = members.groupBy("node").agg(F.sum("members").alias("degree"))
    leaders = members.join(degree, "node").groupBy("bucket").agg(
        F.max(F.struct("degree", F.negative("node").alias("order"))).alias("top"))
    stars = (members.join(leaders, "bucket").select(F.col("node").alias("a"), F.negative("top.order").alias("b"))
             .where("a <> b").distinct())
    links = _confirmed(stars, texts, percent)
    found = components.connected(links)

    open_links = _remaining_links(members, classes, found, texts, percent).checkpoint()
    merged = components.connected(open_links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    labels = (classes.drop("bands").join(found, "node", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .join(merged, "component", "left")
              .select(*same_set, F.coalesce("merged", "component").alias("component_id")))
    labels = labels.groupBy(*same_set).agg(F.min("component_id").alias("component_id")).checkpoint()
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(labels, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    left = texts.withColumnsRenamed({"node": "a", "text": "text_a"})
    right = texts.withColumnsRenamed({"node": "b", "text": "text_b"})
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(percent), "a long, b long")


def _remaining_links(members: DataFrame, classes: DataFrame, found: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between components that share a bucket, as pairs of components."""
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    placed = placed.join(mixed, "bucket").select("bucket", "node", "n_shingles", "component").checkpoint()
    lone = (texts.join(placed.select("node").distinct(), "node", "left_semi").mapInArrow(_shingles, "node long, shingle long")
            .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
            .groupBy("node").agg(F.count("*").alias("lone")))
    # What a document can share with another one, at most; a link needs that much of its own set alone.
    common = F.col("n_shingles") - F.coalesce("lone", F.lit(0))
    able = (placed.join(lone, "node", "left").withColumn("common", common)
            .where(F.col("common") * 100 >= F.col("n_shingles") * percent)
            .join(classes.select("node", "n_shingles", "bands"), ["node", "n_shingles"])
            .select("bucket", "node", "component", "n_shingles", "common", "bands").checkpoint())
    a, b = able.alias("a"), able.alias("b")
    shares = F.least("a.common", "b.common")
    place = F.array_position("a.bands", F.col("a.bucket"))
    earlier = F.arrays_overlap(F.slice("a.bands", F.lit(1), (place - 1).cast("int")), F.slice("b.bands", F.lit(1), (place - 1).cast("int")))
    pairs = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (shares * 100 >= (F.col("a.n_shingles") + F.col("b.n_shingles") - shares) * percent)
                   & ~earlier)  # a pair counts in the first bucket that it shares
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                         F.col("a.component").alias("component_a"), F.col("b.component").alias("component_b")).checkpoint()
    linked = _confirmed(pairs.select("a", "b").distinct(), texts, percent)
    return pairs.join(linked, ["a", "b"], "left_semi").select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
