"""Text fingerprints: the order of documents, likeness, and the search against brute force."""

from __future__ import annotations

import hashlib
import random

from vitrine.llm.text_fingerprints import compare_with_edits, fingerprint, within_radius


def _signed(value):
    return value - 2**64 if value >> 63 else value


def test_each_document_meets_the_next(spark):
    made = random.Random(2)
    texts = [" ".join(made.choices([f"word{k}" for k in range(3000)], k=made.randrange(1, 300))) for _ in range(150)]
    texts[3:6] = [None, "", "é🙂x"]
    texts[10] = texts[11]
    ids = sorted(made.sample(range(10_000), len(texts)))
    rows = list(zip(ids, texts))
    made.shuffle(rows)
    got = {r.doc_id: r for r in compare_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4), every=1).collect()}
    assert len(got) == len(texts)
    texts = [text or "" for text in texts]
    for i, (key, text, after) in enumerate(zip(ids, texts, texts[1:] + texts[:1])):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        row, own = got[key], fingerprint(text) % 2**64
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == f"{own:016x}"
        assert row.near_next == 1 - (own ^ fingerprint(after) % 2**64).bit_count() / 64
        assert row.n_within == sum((own ^ fingerprint(t) % 2**64).bit_count() <= 3 for t in texts) - 1
    assert sum(r.near_edited for r in got.values()) > 1.3 * sum(r.near_next for r in got.values())


def test_search_finds_all_in_radius(spark):
    made = random.Random(4)
    centres = [made.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in made.sample(range(64), made.randrange(6))) for c in centres for _ in range(20)}
    df = spark.createDataFrame([(_signed(p),) for p in prints], "bits long")
    for radius in (0, 3, 5):
        got = {(r.bits, r.near) for r in within_radius(df, df, radius).collect()}
        assert got == {(_signed(a), _signed(b)) for a in prints for b in prints if (a ^ b).bit_count() <= radius}


def test_single_and_no_document(spark):
    one = spark.createDataFrame([(7, "just one text here")], "doc_id long, text string")
    assert compare_with_edits(one).first().near_next == 1.0
    assert compare_with_edits(one.limit(0)).count() == 0
