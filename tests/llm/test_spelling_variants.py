"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from zonekit.llm import spelling_variants as spelling

DOCS = "doc_id long, text string, word string"  # an extra column with a clashing name


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio=2):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_variants_match_comparing_all_pairs(spark):
    draw = random.Random(6)
    words = {"".join(draw.choices("abé", k=draw.randrange(5, 8))) for _ in range(250)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "zz" * 30, "zz" * 30 + "z"}
    counts = {w: draw.choice([3, 3, 4, 6, 7, 13, 30, 80]) for w in words}
    tokens = [w.upper().replace("É", "é") if draw.random() < 0.1 else w for w, n in counts.items() for _ in range(n)] + ["rareone", "rareone", "tiny"] * 2
    draw.shuffle(tokens)
    rows = [(i, "-1 ".join(tokens[i::40]), "x") for i in range(40)] + [(90, None, "x"), (91, "", None), (None, "7 . ,", "x")]
    counts["rareone"] = 4
    got = spelling.spelling_variants(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_variants(counts)


def test_nodes_number_beginnings_across_partitions(spark):
    draw = random.Random(8)
    words = {"".join(draw.choices("ab", k=draw.randrange(1, 12))) for _ in range(400)}
    table = spark.createDataFrame([(w,) for w in words], "word string").withColumn("n", F.lit(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spelling.trie_nodes(table).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.place >> spelling.PART_BITS for r in rows}) > 2
    node_of = {}
    for r in rows:
        assert len(r.nodes) == len(r.word) + 1
        for i, node in enumerate(r.nodes):
            assert node_of.setdefault(r.word[:i], node) == node
    assert len(set(node_of.values())) == len(node_of)
    assert [r.word for r in sorted(rows, key=lambda r: r.place)] == sorted(words)


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 20_000
    docs = spark.createDataFrame([(i, f"{long} {long}c", "x") for i in range(3)] + [(9, long, "x")] * 5, DOCS)
    found = {len(r.word): (len(r.form or ""), r.n, r.n_near) for r in spelling.spelling_variants(docs).collect()}
    assert found == {40_000: (0, 8, 1), 40_001: (40_000, 3, 1)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_word_counts_lower_only_ascii_letters(spark):
    docs = spark.createDataFrame([(1, "Élan élan ÉLAN x9y Straße_straße", "x")], DOCS)
    assert Counter({r.word: r.n for r in spelling.word_counts(docs).collect()}) == Counter(
        {"Élan": 2, "élan": 1, "x": 1, "y": 1, "straße": 2})
