"""Packing: whole documents, all limits kept, hardly more sequences than needed."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.best_fit_packing import cut_documents, pack_best_fit, sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _sequences(packed):
    found = defaultdict(list)
    for row in packed.collect():
        found[row.sequence_id].append((row.offset, row.length))
    for parts in found.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *(length for _, length in parts)])[:-1].tolist()
    return list(found.values())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_limit_holds(spark, rule):
    lengths = np.random.default_rng(1).integers(1, 101, 3000).tolist() + [100] * 50
    pieces = spark.createDataFrame([(n, i, "x") for i, n in enumerate(lengths)], "length long, name long, offset string")
    packed = pack_best_fit(pieces, size=100, max_documents=4, max_attention=6000, rule=rule, together=500)
    assert sorted(r.name for r in packed.select("name").collect()) == list(range(len(lengths)))
    for parts in _sequences(packed):
        assert sum(n for _, n in parts) <= 100 and len(parts) <= 4
        assert len(parts) == 1 or sum(n * n for _, n in parts) <= 6000


def test_as_few_sequences_as_the_tokens_need(spark):
    lengths = np.random.default_rng(2).integers(1, 600, 5000)
    packed = pack_best_fit(spark.createDataFrame([(int(n),) for n in lengths], "length long"), size=2048, together=800)
    assert len(_sequences(packed)) == -(-int(lengths.sum()) // 2048)


def test_documents_come_back_from_their_sequences(spark):
    texts = [None, "", "one two three", "word " * 70, "Straße 12, again", "one two three"]
    docs = spark.createDataFrame([(i // 2, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    packed = pack_best_fit(cut_documents(docs, VOCABULARY, 0, size=32), size=32).persist()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 32
    got = defaultdict(list)
    for r in packed.orderBy("doc_id", "start", F.col("length").desc()).collect():
        assert r.start == r.piece * 32
        got[r.doc_id].append(whole[r.sequence_id][r.offset:r.offset + r.length].tolist())
    model = Tokenizer.from_file(VOCABULARY)
    want = [[*model.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert got[0] == [[0], [0]]
    assert sorted(sum(got[1], [])) == sorted(want[2] + want[3])
    assert sorted(got[2]) == sorted(want[4:])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_best_fit(cut_documents(docs, VOCABULARY, 0)).count() == 0
