"""Token ids of documents in compressed shard files with quick access to single documents.

Every document is one zstandard frame, compressed with a dictionary that all shards share, because short
documents hold too little to compress alone.  A shard ends with an index of its documents and the
dictionary's hash.

Shard: the frames; the index as an Arrow stream (``doc_id, offset, size, n_tokens``); the index's size as 8
little-endian bytes; the dictionary's SHA-256; the mark ``TOKENS01``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import workspace
from clickflow.llm import encoding, storage

MARK = b"TOKENS01"
END_ID = 1
DICTIONARY = "ids.dictionary"
DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 64 << 10
_READ_BYTES = 4 << 20


def train_dictionary(documents: DataFrame, tokenizer: str, rows: int = SAMPLE_ROWS) -> bytes:
    """A dictionary from the serialized ids of about ``rows`` random documents (their first 64 KB of ids each).

    Empty if there is too little text to train on; frames then stand alone.
    """
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, bounds in encoding.encoder(tokenizer).encode(batch.column("text"), END_ID):
                yield pa.RecordBatch.from_arrays([pa.array(
                    [ids[a:min(b, a + SAMPLE_BYTES // 4)].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                    pa.binary())], ["ids"])

    share = min(1.0, rows / max(documents.count(), 1))
    sample = documents.select("text").sample(share, seed=1).mapInArrow(serialize, "ids binary").toArrow().column("ids").to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(folder: str, tokenizer: str, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"shard-{TaskContext.get().partitionId():06d}.tokens"
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        doc_ids, sizes, tokens = [], [], []
        with storage.new_file(folder, name) as out:
            for batch in batches:
                for row, ids, bounds in encoding.encoder(tokenizer).encode(batch.column("text"), END_ID):
                    raw = memoryview(ids.astype("<u4").tobytes())
                    frames = [pack.compress(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                    out.write(b"".join(frames))
                    doc_ids.append(batch.column("doc_id").slice(row, len(frames)))
                    sizes.append(np.array([len(f) for f in frames], np.int64))
                    tokens.append(np.diff(bounds))
            size = np.concatenate([np.zeros(0, np.int64), *sizes])
            index = pa.table({"doc_id": pa.chunked_array(doc_ids, pa.int64()), "offset": np.cumsum(size) - size, "size": size,
                              "n_tokens": np.concatenate([np.zeros(0, np.int64), *tokens])})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_table(index)
            tail = sink.getvalue()
            out.write(tail)
            out.write(len(tail).to_bytes(8, "little") + hashlib.sha256(dictionary).digest() + MARK)
        yield pa.RecordBatch.from_pydict({"name": [name], "documents": pa.array([index.num_rows], pa.int64()),
                                          "tokens": pa.array([int(sum(t.sum() for t in tokens))], pa.int64())})
    return run


def write(documents: DataFrame, folder: str, tokenizer: str) -> None:
    """Encode ``documents(doc_id, text)`` into a new ``folder``, in ascending doc_id order over the shards.

    Each document is closed with id 1.  A null text is empty; null ids come first; repeated rows are all stored.
    """
    workspace.ensure_context_checkpoint_dir(documents.sparkSession)
    storage.create(folder)
    dictionary = train_dictionary(documents, tokenizer)
    with storage.new_file(folder, DICTIONARY) as out:
        out.write(dictionary)
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = ordered.mapInArrow(_write(folder, tokenizer, dictionary), "name string, documents long, tokens long").checkpoint()
    storage.commit(folder, files, dictionary=hashlib.sha256(dictionary).hexdigest())


class Shard:
    """Random access to one shard file."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        system, path = storage.locate(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        end = self.file.size() - 48
        tail = self.file.read_at(48, end)
        if tail[40:] != MARK or tail[8:40] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token shard of this dictionary")
        size = int.from_bytes(tail[:8], "little")
        self.index = pa.ipc.open_stream(self.file.read_at(size, end - size)).read_all()
        self._frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def document(self, doc_id: int) -> np.ndarray:
        """The ids of one document, read and unpacked alone."""
        row = pa.compute.index(self.index["doc_id"], doc_id).as_py()
        if row < 0:
            raise KeyError(doc_id)
        return np.frombuffer(self._frames.decompress(self.file.read_at(self.index["size"][row].as_py(), self.index["offset"][row].as_py())), "<u4")

    def documents(self) -> Iterator[bytes]:
        """The little-endian ids of all documents in order."""
        offset, size = self.index["offset"].to_numpy(), self.index["size"].to_numpy()
        row = 0
        while row < len(size):
            end = max(row + 1, int(np.searchsorted(offset + size, offset[row] + _READ_BYTES, "right")))
            block = memoryview(self.file.read_at(int(offset[end - 1] + size[end - 1] - offset[row]), int(offset[row])))
            for at, n in zip((offset[row:end] - offset[row]).tolist(), size[row:end].tolist(), strict=True):
                yield self._frames.decompress(block[at:at + n])
            row = end


def read_dictionary(folder: str) -> bytes:
    system, path = storage.locate(folder)
    with system.open_input_stream(f"{path}/{DICTIONARY}") as f:
        return f.read()


def read(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids`` of every stored document.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers.
    """
    dictionary = read_dictionary(folder)
    before, shards = 0, []
    for f in storage.manifest(folder)["files"]:
        shards.append((f["name"], before))
        before += f["tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("before").to_pylist(), strict=True):
                shard = Shard(folder, name, dictionary)
                row, documents = 0, shard.documents()
                for part in shard.index.select(["doc_id", "n_tokens"]).to_batches(2000):
                    raw = [next(documents) for _ in range(part.num_rows)]
                    tokens = part.column("n_tokens").to_numpy()
                    columns = {"doc_id": part.column("doc_id"), "start": pa.array(start + np.cumsum(tokens) - tokens),
                               "n_tokens": part.column("n_tokens"), "ids_crc32": pa.array([zlib.crc32(r) for r in raw], pa.int64())}
                    if with_ids:
                        columns["ids"] = pa.array([np.frombuffer(r, "<i4") for r in raw], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)
                    start, row = start + int(tokens.sum()), row + part.num_rows

    names = spark.createDataFrame(shards, "name string, before long").repartition(max(1, len(shards)))
    return names.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))
