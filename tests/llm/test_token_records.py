"""Token records: exact ids, order, framing and damage."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm.crc32c import crc32c
from vitrine.llm.token_records import frame, read_token_records, unframe, write_token_records

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [None, "", " ", "Hello, World!  it's   RAINING\n\n\tagain", "É combiné ΑΣ Σ ΟΔΥΣΣΕΎΣ. straße",
         "<|endoftext|> is text", "x" * 5000, "a\x1cb\x85c　d e", "日本語 テキスト 12345", "\r\n ok \x00 nul",
         "İstanbul İ ǅ", "end"]


def _expected(texts):
    model = Tokenizer.from_file(VOCABULARY)
    model.encode_special_tokens = True
    return [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_checksum_check_value():
    assert crc32c([b"123456789", b""]).tolist() == [0xE3069283, 0]


def test_damaged_record_is_noticed():
    record = frame([b"abcdef"])[0]
    assert unframe([record]) == [b"abcdef"]
    with pytest.raises(ValueError):
        unframe([record[:14] + b"x" + record[15:]])


def test_records_round_trip(spark, scratch):
    ids = [(i * 7) % len(TEXTS) for i in range(len(TEXTS))]
    rows = spark.createDataFrame([(i, TEXTS[i], "x", 0) for i in ids], "doc_id long, text string, file string, ids int")
    index = write_token_records(rows.repartition(3), scratch, VOCABULARY, 1)
    got = sorted(read_token_records(index, scratch).collect(), key=lambda r: r.doc_id)
    want = _expected(TEXTS)
    assert [r.ids for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in want]
    shuffled = read_token_records(index.orderBy(index.n_bytes.desc()).where("doc_id % 2 = 0"), scratch).collect()
    assert {r.doc_id: r.ids for r in shuffled} == {i: want[i] for i in range(0, len(TEXTS), 2)}


def test_empty_table_gives_no_records(spark, scratch):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_records(write_token_records(rows, scratch, VOCABULARY, 1), scratch).count() == 0
