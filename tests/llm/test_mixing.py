"""Mixing sources: targets, quotas and what is taken, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from zonekit.llm import mixing

DOCS = "doc_id long, text string, source string, size string"  # an extra column with a clashing name


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight; whoever is above its limit stays there and the rest share again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = left / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if level * weight[s] > most * sizes[s]]
        if not above:
            return fixed | {s: level * weight[s] for s in free}
        for s in above:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def plain_quotas(targets, seats):
    """One seat at a time to the highest quotient, the first source winning ties."""
    won = Counter()
    for _ in range(seats):
        won[max(targets, key=lambda s: (targets[s] / (2 * won[s] + 1), -s))] += 1
    return won


def test_targets_share_the_excess_of_small_sources(spark):
    draw = random.Random(3)
    for case in ({"a": 10, "b": 10, "c": 1000}, {"a": 0, None: 5, "é": 70, "z": 1}, {"x": 0},
                 {f"s{i}": draw.randrange(1, 10 ** draw.randrange(1, 7)) for i in range(25)}):
        table = spark.createDataFrame(list(case.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert got == pytest.approx(plain_targets(case))


def test_quotas_are_those_of_seat_by_seat_apportionment(spark):
    draw = random.Random(5)
    for n, seats in ((1, 7), (5, 3), (12, 40), (30, 1000)):
        targets = {i: float(draw.randrange(1, 1000)) for i in range(n)} | {n: 5.0, n + 1: 5.0}
        table = spark.createDataFrame(list(targets.items()), "place int, target double")
        got = defaultdict(Counter)
        for r in mixing.shard_quotas(table, seats, shards=4).collect():
            got[r.shard][r.place] = r.upto
        for shard in range(4):
            assert +got[shard] == plain_quotas(targets, int(seats * (shard + 1) / 4 + 0.5))


def test_mix_follows_targets_and_repeats_no_document_too_often(spark):
    draw = random.Random(9)
    rows = [(i, " ".join("w" * draw.randrange(1, 4) for _ in range(draw.randrange(60))), draw.choice(["big"] * 20 + ["b", "tiny", None]), "x")
            for i in range(600)]
    rows += [(1000, None, "big", "x"), (1001, " \t\n", "empty", "x"), (1002, "long " * 30_000, "é", None), (3, "again", "b", "x"), (None, "no id", "b", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mixed_documents(docs, mixing.word_count(F.col("text"))).cache()
    got = mixed.collect()
    assert len(got) == len(rows)
    words = defaultdict(int)
    for _, text, source, _ in rows:
        words[source] += len((text or "").split())
    targets = plain_targets(words)
    source_of = {doc_id: source for doc_id, _, source, _ in rows if doc_id != 3}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        if r.doc_id in source_of:
            assert r.source_size == words[source_of[r.doc_id]] and r.target == pytest.approx(targets[source_of[r.doc_id]])
        taken[r.source_size, r.target] += r.taken
    for (_, target), total in taken.items():
        assert total == pytest.approx(target, rel=0.01)

    pieces = mixing.mixed_pieces(mixed).collect()
    by_doc = Counter()
    for p in pieces:
        by_doc[p.doc_id] += p.n_words
    expected = Counter()
    for r in got:
        expected[r.doc_id] += r.taken
    assert +by_doc == +expected
    per_shard = Counter()
    for p in pieces:
        per_shard[p.shard] += p.n_words
    assert max(per_shard.values()) - min(per_shard.values()) <= 0.01 * sum(per_shard.values())
    again = mixing.mixed_documents(docs, mixing.word_count(F.col("text"))).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_of_nothing_is_empty(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mixed_documents(docs, mixing.word_count(F.col("text"))).count() == 0
    blank = spark.createDataFrame([(1, None, None, None)], DOCS)
    row = mixing.mixed_documents(blank, mixing.word_count(F.col("text"))).first()
    assert (row.size, row.taken, row.target) == (0, 0, 0.0)
