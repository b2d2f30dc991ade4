"""Every corpus job on the smallest tables: a row for each input row, and values that follow from the texts themselves."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from draftlens.llm import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _documents(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_document_jobs(spark, tables):
    docs = _documents(spark, tables)
    for job, parts, rest in ((jobs.document_quality, 4, 2), (jobs.document_language, 3, 1)):
        for r in job(spark, tables).collect():
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == rest)
            assert 0 <= r["score"] <= 1
            assert "predicted" not in r or r["predicted"] == (r["score"] >= 0.7)
            assert "lang_pred" not in r or r["lang_pred"] == "und" or re.search(r"[^\W\d_]", docs[r["doc_id"]])
    copies = jobs.document_copies(spark, tables).collect()
    assert sorted(r["doc_id"] for r in copies) == sorted(docs)
    for r in copies:
        words = docs[r["doc_id"]].translate({k: k + 32 for k in range(65, 91)}).split(" ") if not re.search(r"[\t-\r]", docs[r["doc_id"]]) else None
        words = [w for w in words if w] if words is not None else None
        assert words is None or r["n_shingles"] == len({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else ())
        assert r["kept"] == (r["doc_id"] == r["component_id"]) and r["component_id"] <= r["doc_id"]
    for r in jobs.repeated_documents(spark, tables).collect():
        text = re.sub(r"[\x20\x09-\x0D]", "", docs[r["doc_id"]])
        assert (r["text_sha256"], r["kept"]) == (hashlib.sha256(text.encode()).hexdigest(), r["doc_id"] == r["keep_id"]) and r["group_size"] >= 1
        assert re.sub(r"[\x20\x09-\x0D]", "", docs[r["keep_id"]]) == text


def test_packed_sequences(spark, tables):
    from draftlens.llm.packing import token_ids
    docs, found = _documents(spark, tables), jobs.packed_sequences(spark, tables).toPandas()
    for doc, pieces in found.groupby("doc_id"):
        ids = b"".join(n.to_bytes(4, "little") for n in [*token_ids(docs[doc], jobs.tokenizer_file()), 0])
        assert 4 * pieces.length.sum() == len(ids)
        assert all(zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32 for r in pieces.itertuples())
    assert set(found.doc_id) == set(docs)
    placed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert placed.sum().max() <= 2048 and len(placed) <= found.length.sum() / 2048 * 1.02 + 2


def test_benchmark_overlap(spark, tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    items = [(str(r["item_id"]), split(r["text"])) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    docs = _documents(spark, tables)
    windows = {}
    for item, words in items:
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    for r in jobs.benchmark_overlap(spark, tables).collect():
        words, hit, named = split(docs[r["doc_id"]]), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    named |= found
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(words), len(hit), len(named), digest, bool(hit))


def test_page_and_vector_jobs(spark, tables):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    for r in jobs.page_archive(spark, tables).collect():
        payload = (pages[r["page_id"]]["html"] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"] == "revisit") == (r["refers_to"] is not None)
    for r in jobs.page_text(spark, tables).collect():
        assert r["url"] == pages[r["page_id"]]["url"] and r["n_chars"] == len(r["text"])
    verdicts = jobs.page_verdicts(spark, tables).collect()
    assert len(verdicts) == len(pages)
    assert all(r["verdict"] == jobs.URL_RULES.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in verdicts)
    links = jobs.embedding_links(spark, tables).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) and (r["n_links"] > 0 or r["kept"]) for r in links)
    clusters = jobs.vector_clusters(spark, tables).toPandas()
    assert (clusters.groupby("cluster").distance.sum() == clusters.groupby("cluster").cluster_inertia.first()).all()
    assert set(clusters.inertia) == {clusters.distance.sum()} and clusters.groupby("cluster").centroid_sha256.nunique().max() == 1
