"""The ready-made jobs and the pipeline's stages over the small tables full of nulls and repeated rows."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from memberlake.llm import queries
from memberlake.tables import read_table

# One row for each document, and the columns that begin the result.
BY_DOCUMENT = {
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.document_likelihoods: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    queries.near_duplicate_documents: ["doc_id", "fingerprint", "component_id"],
    queries.document_secrets: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    queries.sharded_documents: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    queries.document_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    queries.encoded_documents: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.similar_documents: ["doc_id", "n_shingles", "component_id", "kept"],
}


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]


@pytest.mark.parametrize("job", BY_DOCUMENT, ids=lambda job: job.__name__)
def test_every_document_has_a_row(spark, odd_dir, documents, job):
    found = job(spark, odd_dir)
    assert found.columns[: len(BY_DOCUMENT[job])] == BY_DOCUMENT[job]
    assert sorted(str(r["doc_id"]) for r in found.select("doc_id").collect()) == sorted(str(i) for i, _ in documents)


def test_shards_are_equal_in_bytes_and_gapless(spark, odd_dir, documents):
    rows = queries.sharded_documents(spark, odd_dir).collect()
    whole = lambda text: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted(whole(text) for _, text in documents)
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    assert sorted(shards) == list(range(24))
    assert all(sorted(slot for slot, _ in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(size for _, size in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)


def test_stages_follow_each_other(spark, odd_dir):
    docs = before = read_table(spark, odd_dir, "documents")
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit = spark.conf.get(key)
    try:
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, odd_dir)
            assert after.columns == before.columns, name
            assert after.join(before.select("doc_id").distinct(), "doc_id", "left_anti").where("doc_id IS NOT NULL").isEmpty()
            docs = after
    finally:
        spark.conf.set(key, limit)
    kept = docs.count()
    assert 0 < kept < before.count()
    packed = corpus_pipeline.run(spark, odd_dir)
    assert spark.conf.get(key) == limit
    assert packed.where("start = 0").count() == kept
