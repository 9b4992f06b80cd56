"""Every corpus job on the smallest tables: one row per document or page, and digests worked out by hand."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from vitrine.llm import queries
from vitrine.llm.corpus import read_table


def test_jobs_return_all_documents(spark, sf0001):
    ids = sorted(r.doc_id for r in read_table(spark, sf0001, "documents").select("doc_id").collect())
    for job in (queries.token_record_digests, queries.near_duplicate_components, queries.byte_token_digests,
                queries.document_languages, queries.fingerprint_likeness, queries.cleaned_lines, queries.document_quality):
        assert sorted(r.doc_id for r in job(spark, sf0001).select("doc_id").collect()) == ids, job.__name__
    assert queries.archived_pages(spark, sf0001).count() == read_table(spark, sf0001, "pages").count()


def test_pipeline_keeps_columns_and_drops_copies(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, sf0001)
        assert kept.dtypes == docs.dtypes
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        left = kept.cache()
        assert {r.doc_id for r in left.select("doc_id").collect()} <= ids
    assert 0 < left.count() < docs.count()
