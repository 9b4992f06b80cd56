"""Benchmark leaks against every window of every document, compared shingle by shingle."""

from __future__ import annotations

import random
from collections import Counter

from vitrine.llm.benchmark_leaks import find_leaks, split_words, without_leaks


def _shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def _brute(docs, items):
    found = {}
    for doc, text in docs:
        words = split_words(text or "")
        for item, wanted in items:
            wanted = split_words(wanted or "")
            for start in range(max(1, len(words) - len(wanted) + 1)):
                a, b = _shingles(words[start:start + len(wanted)]), _shingles(wanted)
                if a and b:
                    similarity = (a & b).total() / (a | b).total()
                    if similarity >= 0.8:
                        found[doc, item] = max(similarity, found.get((doc, item), 0))
    return found


def test_all_similar_windows_are_found(spark):
    made = random.Random(8)  # made-up texts of numbered words

    def words(n):
        return [f"w{made.randrange(400)}" for _ in range(n)]

    items = [(i, words(made.randrange(5, 90))) for i in range(40)]
    docs = []
    for i in range(150):
        text = words(made.randrange(0, 300))
        if i % 3:
            passage = list(made.choice(items)[1])
            for _ in range(made.randrange(3)):
                passage[made.randrange(len(passage))] = "other"
            if made.random() < 0.3:
                del passage[made.randrange(len(passage))]
            at = made.randrange(len(text) + 1)
            text[at:at] = [word.upper() + "," for word in passage]
        docs.append((i, " ".join(text)))
    items = [(i, " ".join(text)) for i, text in items] + [(90, None), (91, "w1"), (92, "")]
    docs += [(900, None), (901, ""), (902, "w1")]
    want = _brute(docs, items)
    assert len(want) >= 30
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for part_bytes in (4 << 20, 2000):
        got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(table, benchmark, part_bytes=part_bytes).collect()}
        assert got == want
    kept = without_leaks(table, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _ in docs} - {i for i, _ in want})
    assert kept.columns == table.columns


def test_items_in_scripts_without_spaces_are_found(spark):
    # made-up questions
    items = [(1, "哪一条河流是世界上最长的河流？"), (2, "日本で一番高い山は何ですか。"), (3, "แม่น้ำสายใดยาวที่สุดในโลก")]
    docs = [(i, f"前文、{text}後文 and more") for i, text in items] + [(4, "这里没有任何问题，只有一段普通的文字。")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert find_leaks(docs.limit(0), none).count() == 0
