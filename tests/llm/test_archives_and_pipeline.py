"""Archives read back what was written, suffix arrays are sorted, and the pipeline keeps clean documents."""

import hashlib
import io
import random

import pytest

import corpus_pipeline
from emporia.llm import warc
from emporia.llm.suffix_array import suffix_array


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 16))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "u", "é" * 60), (1, "u\n1", "é" * 60), (2, None, "short"), (5, "u", "short"), (7, "u", None), (8, "u", "x" * 300_000), (8, "u", "x" * 300_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(tuple(r) for r in warc.archive_report(spark, str(tmp_path)).collect())
    data = {i: (h or "").encode() for i, _, h in pages}
    row = lambda i, kind, first: (i, len(data[i]), hashlib.sha256(data[i]).hexdigest(), kind, first)
    assert found == sorted([row(1, "response", None), row(2, "response", None), row(3, "revisit", 1), row(5, "response", None), row(7, "response", None), row(8, "response", None), row(8, "revisit", 8)], key=lambda r: (r[0], r[1], r[2], r[3]))


def test_damaged_archives_are_errors():
    body = b"<p>page</p>"
    record = warc.record_bytes("u", "1", body, len(body), warc.sha256(body), None, False, "2024-01-01T00:00:00Z")
    fields, size, payload = next(warc.read_records(io.BytesIO(warc.gzip_member(record)), keep_payload=True))
    assert (fields["warc-type"], size, payload) == ("response", len(body), body)
    for broken in (warc.gzip_member(record.replace(b"page", b"pAge")), warc.gzip_member(record[:-6]), warc.gzip_member(record)[:-20]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken)))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(90))
    item, copied = prose(), prose()
    secret = 'password = "a1b2c3d4e5f6g7"'  # made up for this test
    clean = [(i, prose(), "s1") for i in range(20)]
    docs = [*clean, (30, copied, "s1"), (31, copied, "s1"), (32, copied + " x", "s1"), (40, item, "s1"), (50, "too short", "s1"), (60, prose() + " " + secret, "s1"), (70, None, None)]
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in now.collect()}
    assert set(kept) == {*range(20), 30, 60} and all(kept[i] == t for i, t, _ in clean)
    assert secret[12:] not in kept[60]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(kept)
