"""Shared lines against plain sets of sites."""

from __future__ import annotations

import random

from vitrine.llm.shared_lines import remove_shared_lines


def test_only_the_first_of_each_shared_line_stays(spark):
    made = random.Random(6)  # made-up lines; line k is on about k + 1 of 25 sites
    rows = []
    for i in range(400):
        lines = [f"line number {k} here" for k in range(25) if made.random() < 0.5 and i % 25 <= k]
        lines += [f"own line of {i}", "short", "", "  line number 24 here "][:made.randrange(5)]
        made.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site{i % 25}" if i % 40 else None, i))
    rows += [(900, None, "site1", None), (901, "", None, 0)]
    for min_sites in (3, 10):
        sites, first = {}, {}
        for i, text, site, _ in rows:
            for place, line in enumerate((text or "").split("\n")):
                first.setdefault(line.strip(" "), (i, place))
                sites.setdefault(line.strip(" "), set()).update([site] if site else [])
        want = {}
        for i, text, _, _ in rows:
            kept = [line for place, line in enumerate((text or "").split("\n"))
                    if not line.strip() or len(sites[line.strip(" ")]) < min_sites or first[line.strip(" ")] == (i, place)]
            want[i] = None if text is None else "\n".join(kept)
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line long").repartition(6)
        got = remove_shared_lines(docs, min_sites=min_sites)
        assert got.columns == [*docs.columns, "n_lines_removed"]
        rows_got = got.collect()
        assert {r.doc_id: r.text for r in rows_got} == want and len(rows_got) == len(rows)
        assert sum(r.n_lines_removed for r in rows_got) > 300


def test_short_and_unspaced_lines_count_but_blank_ones_stay(spark):
    shared = ["Menu", "Read more", "版权所有，未经许可不得转载本网站的任何内容。", "สงวนลิขสิทธิ์"]  # made-up page furniture
    text = "\n".join([*shared, "", "\r", "\u3000"])
    docs = spark.createDataFrame([(i, text, f"site{i}") for i in range(12)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in remove_shared_lines(docs).collect()}
    assert got == {0: text} | {i: "\n\r\n\u3000" for i in range(1, 12)}


def test_long_passages_need_fewer_sites(spark):
    # made-up passages: 51 words of one letter, half as long a line, and a short one
    passage, line, short = " ".join("a" * 51), "b" * 50, "c" * 20
    text = "\n".join([passage, line, short])

    def left(sites):
        docs = spark.createDataFrame([(i, text, f"site{i % sites}") for i in range(12)],
                                     "doc_id long, text string, source string")
        rows = {r.doc_id: r.text for r in remove_shared_lines(docs).collect()}
        assert rows.pop(0) == text and len(set(rows.values())) == 1
        return rows[1].split("\n")

    assert left(1) == [passage, line, short]
    assert left(2) == left(3) == [line, short]
    assert left(4) == [short]


def test_line_ends_of_any_kind_and_a_clashing_column(spark):
    # made-up page furniture, with another line end on every second site
    rows = [(i, ("\r\n" if i % 2 else "\n").join(["Read more about our shop", f"own line {i}", "\tMenu "]), f"site{i}", "kept")
            for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines_removed string")
    got = remove_shared_lines(docs)
    assert got.columns == docs.columns and {r.n_lines_removed for r in got.collect()} == {0, 2}
    named = remove_shared_lines(docs, removed="gone").where("doc_id = 3").first()
    assert (named.text, named.gone, named.n_lines_removed) == ("own line 3\r", 2, "kept")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert remove_shared_lines(docs).count() == 0
