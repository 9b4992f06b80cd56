"""Byte-level BPE: the same ids as plain rank-by-rank merging of each piece, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.byte_bpe import (SPLIT_PATTERN, byte_bpe, decode_documents, decode_ids, encode_documents, read_ranks,
                                  token_table)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})

PARTS = st.sampled_from(["the", "ing", "aaaa", " ", "  ", "\n", "\t", "'s", "é", "é", "日本", "🙂", "\x1c", "\x85", "12",
                         "...", "<|endoftext|>"]) | st.characters(exclude_categories=["Cs"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS, max_size=25).map("".join))
def test_ids_equal_plain_merging(text):
    bpe = byte_bpe(RANKS)
    ids = bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text)
    assert decode_ids(ids, token_table(RANKS)) == text.encode()


def test_long_runs():
    for text in ("a" * 100_000, " " * 50_000, "abc" * 30_000):
        assert np.frombuffer(byte_bpe(RANKS).encode(text), "<u4").tolist() == LIBRARY.encode_ordinary(text)


def test_documents_round_trip(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "Où est-il?\n\n  ici", None), (3, "Où est-il?\n\n  ici", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id, bytes(r.text).decode()) for r in got) == [(i, t or "") for i, t, _ in rows]
    assert [r.source for r in sorted(got, key=lambda r: r.doc_id)][:2] == ["a", "b"]
    assert decode_documents(encode_documents(docs.limit(0), RANKS), RANKS).count() == 0
