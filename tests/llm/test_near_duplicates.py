"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from vitrine.llm.near_duplicates import (fingerprint_links, fingerprints, keep_one_of_each_group,
                                         near_duplicate_groups)
from vitrine.operators.graph import star_components

SCHEMA = "doc_id long, text string, bits string, node int"


def _fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits):
    """Smallest key reachable, by brute force over all pairs."""
    label = {i: i for i in prints}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _texts():
    made = random.Random(5)  # made-up texts: originals, copies, lightly edited copies, and odd ones
    texts = [None, "", "   ", "one", "ONE", "three short words", "É à é"]
    for _ in range(25):
        words = [f"w{made.randrange(900)}" for _ in range(made.randrange(5, 400))]
        texts.append(" ".join(words))
        for _ in range(made.randrange(4)):
            copy = list(words)
            copy[made.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    return texts


def test_groups_match_brute_force(spark):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.bits % 2**64 for r in fingerprints(rows).collect()} == prints
    want = _groups(prints, 4)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(rows).collect()} == want
    assert len(set(want.values())) < len(texts)
    kept = keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("max_bits,block", [(4, 4096), (4, 3), (2, 5), (6, 4096), (0, 4)])
def test_links_connect_all_pairs_in_reach(spark, max_bits, block):
    made = random.Random(max_bits)
    prints = set()
    for _ in range(12):  # clusters that drift away from their centre, so that groups are chains
        at = made.getrandbits(64)
        for _ in range(25):
            prints.add(at)
            for _ in range(made.randrange(1, 6)):
                at ^= 1 << made.randrange(64)
    prints = dict(enumerate(sorted(prints)))
    distinct = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in prints.items()], "bits long, node long")
    got = {r.node: r.label for r in star_components(fingerprint_links(distinct, max_bits, block), "a", "b").collect()}
    assert {i: got.get(i, i) for i in prints} == _groups(prints, max_bits)


def test_a_repeated_row_stays_once(spark):
    # made-up rows: one given three times, a copy of it under a larger id, one alone, and two without an id
    rows = [(1, "a b c d e f", "x", 1)] * 3 + [(2, "A b c d e f", "y", 1), (3, "quite another text", "x", 1)]
    rows += [(None, "no id here at all", "x", 1)] * 2
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r[0] or 0 for r in kept) == [0, 0, 1, 3]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
