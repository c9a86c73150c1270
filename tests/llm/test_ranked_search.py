"""Ranked search against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from zonekit.llm import ranked_search

DOCS = "doc_id long, text string, rank string"  # an extra column with a clashing name
ITEMS = "item_id long, text string, doc_id string"


def plain_terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, top=10):
    held = [(i, plain_terms(t)) for i, t, _ in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_terms = len(held), sum(len(t) for _, t in held)
    counts = [(i, len(t), Counter(t)) for i, t in held]
    holding = Counter(term for _, _, c in counts for term in c)
    found = set()
    for item, text, _ in set(items):
        scores = []
        for doc_id, length, words in counts:
            m, score = 100 - 75 + (75 * length * n_docs) // n_terms, 0
            for term in plain_terms(text):
                df, tf = holding[term], words[term]
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((10 ** 9 * tf) // (1000 * tf + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return found


def texts(draw, n):
    words = ["Red", "red", "green", "blue", "Äther", "x1", "naïve", "of", "OF", "日本", "rare" + str(draw.randrange(40))]
    return [draw.choice([" ", "-", "\n", "."]).join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("exact", [ranked_search.EXACT, 2 ** 36])
def test_ranking_matches_plain_scoring(spark, monkeypatch, exact):
    monkeypatch.setattr(ranked_search, "EXACT", exact)  # a low bound makes many vocabulary tiles
    monkeypatch.setattr(ranked_search, "TILE_TERMS", 7)
    draw = random.Random(2)
    docs = [(i * 7 % 211, t, "x") for i, t in enumerate(texts(draw, 120))]
    docs += [(300 + i, docs[0][1], None) for i in range(15)]  # more equal scores than places
    docs += [(400, None, "x"), (401, "", "x"), (402, " .,", "x"), (None, "red green", "x"), (403, "green " * 20_000, "x")]
    items = [(i, t, "x") for i, t in enumerate(texts(draw, 8))] + [(50, None, "x"), (51, "?", "x"), (52, "unknown", "x"),
                                                                    (53, docs[0][1], "x"), (53, docs[0][1], "x"), (54, "red " * 300, None)]
    got = ranked_search.search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items)


def test_items_in_several_blocks_give_the_same_ranking(spark):
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts(draw, 40))], DOCS)
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts(draw, 6))], ITEMS)
    whole = ranked_search.search(docs, items, top=3).collect()
    assert sorted(ranked_search.search(docs, items, top=3, block_bytes=200).collect()) == sorted(whole)


def test_search_of_empty_tables_is_empty(spark):
    docs = spark.createDataFrame([(1, "red", "x")], DOCS)
    items = spark.createDataFrame([(1, "red", "x")], ITEMS)
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
