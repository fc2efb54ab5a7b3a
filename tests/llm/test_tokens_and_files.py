"""Encoding, packing and file formats: exact round trips.  All texts are made up for the tests."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import encoding, packing, storage, token_store, warc

TEXTS = [None, "", "a", "  ", "a  b\n\n c\t\td ", "a\xa0 b", "x   y", "don't  's 'S, a.b,c!", "é ́a<|endoftext|>", "a<|startoftext|> b <|endoftext|><|ENDOFTEXT|>c", "x <|endof text|> <|", "　",
         "\r\n\r\nfoo ", "日本 語", "’s “q”  z", "word " * 3000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_encode_like_whole_texts(name):
    encoder, plain = encoding.Encoder(encoding.tokenizer_file(name)), Tokenizer.from_file(encoding.tokenizer_file(name))
    for row, ids, bounds in encoder.encode(pa.array(TEXTS), 7):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            expected = plain.encode(TEXTS[row + i] or "", add_special_tokens=False).ids
            assert ids[a:b].tolist() == [*expected, 7]


def test_bins_hold_every_piece_and_little_padding():
    lengths = np.minimum(np.random.default_rng(0).lognormal(6, 1.2, 3000).astype(int) + 1, 2048)
    plan, placed, filled = packing.plan_bins(Counter(lengths.tolist())), Counter(), Counter()
    for length, first, sequence, offset, bins in plan.tolist():
        assert first == placed[length]
        placed[length] += bins
        for s in range(sequence, sequence + bins):
            assert filled[s] == offset
            filled[s] += length
    assert placed == Counter(lengths.tolist()) and max(filled.values()) <= 2048
    assert len(filled) <= 1.01 * lengths.sum() / 2048 + 1


def test_two_pieces_replace_one_if_they_fit_tighter():
    plan = packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)
    assert plan[:3, 0].tolist() == [6, 2, 2]


def test_packed_pieces_rebuild_documents(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    path = encoding.tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(documents, path, 64, with_ids=True).orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        pieces = [r for r in rows if r.doc_id == i]
        assert sum((r.ids for r in pieces), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in pieces[1:])
    assert packing.pack(documents.limit(0), path).collect() == []


def test_token_store_round_trip(spark, tmp_path):
    documents = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (3, "twice")], "doc_id long, text string").repartition(4)
    path = encoding.tokenizer_file("word_bpe_49k.json")
    token_store.write(documents, str(tmp_path / "tokens"), path)
    rows = token_store.read(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start, plain = 0, Tokenizer.from_file(path)
    for r in rows:
        assert r.start == start and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
        if r.doc_id not in (None, 3):
            assert r.ids == [*plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
    dictionary = token_store.read_dictionary(str(tmp_path / "tokens"))
    shards = [token_store.Shard(str(tmp_path / "tokens"), f["name"], dictionary) for f in storage.manifest(str(tmp_path / "tokens"))["files"]]
    holder = next(s for s in shards if 7 in s.index["doc_id"].to_pylist())
    assert holder.document(7).tolist() == next(r.ids for r in rows if r.doc_id == 7)


def test_warc_round_trip(spark, tmp_path):
    page = "<p>" + "same " * 40
    pages = [(5, "http://a/ b\r\nX: y", page), (2, "http://c", page), (9, None, page), (1, "u", None), (3, "u", "tiny"), (4, "v", "tiny"), (None, "w", page), (7, "z", "é" * 60)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write(frame, str(tmp_path / "warc"), file_bytes=400)
    rows = {r.page_id: r for r in warc.read(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.refers_to == (2 if page_id in (5, 9) else None) and r.record_type == ("revisit" if r.refers_to else "response")
        assert r.html == (None if r.refers_to else html or "")
    assert len(storage.manifest(str(tmp_path / "warc"))["files"]) > 1


def test_equal_pages_give_equal_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 3000)
    pages = [(i * i, f"u{i}", "x" * (i % 90) + "same " * 30 * (i % 7 == 0)) for i in range(300)] + [(None, "n", "x"), (2**62, "far", "y"), (-(2**62), "near", "z")]
    frame, contents = spark.createDataFrame(pages, "page_id long, url string, html string"), []
    for run, tasks in enumerate((1, 3, 7)):
        folder = tmp_path / f"run-{run}"
        warc.write(frame.orderBy(F.rand(run)).repartition(tasks), str(folder), file_bytes=2000)
        contents.append({f["name"]: (folder / f["name"]).read_bytes() for f in storage.manifest(str(folder))["files"]})
    assert contents[0] == contents[1] == contents[2] and len({n[:12] for n in contents[0]}) > 5


def test_ranges_hold_about_equal_rows(spark):
    ids = [-(2**62), *range(10**6, 10**6 + 5000), *[7 * 10**9] * 300, *range(10**12, 10**15, 10**12), 2**62]
    starts = warc.range_starts(spark.createDataFrame([(i,) for i in ids] + [(None,)], "page_id long"), 100)
    assert starts == sorted(set(starts))
    held = np.unique(np.searchsorted(starts, ids, "right"), return_counts=True)[1]
    assert max(held) <= 300 and sorted(held)[-2] <= 100 and len(held) < 2.5 * len(ids) / 100
    assert warc.range_starts(spark.createDataFrame([], "page_id long"), 5) == []
