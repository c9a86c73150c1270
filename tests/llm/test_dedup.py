"""Duplicate detection against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from zonekit.llm import exact_dedup, passages, simhash_dedup, vector_dedup
from zonekit.llm.components import connected_components

DOCS = "doc_id long, text string, kept string"  # an extra column with a clashing name


def components(nodes, linked):
    """The smallest node reachable from each."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (203, 201), (201, 202)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_groups_ignore_white_space_and_hash_collisions(spark):
    rows = [(5, "a b", "x"), (3, "ab", "x"), (9, " ab ", None), (1, None, "x"), (2, "", "x"), (4, "ba", "x"),
            (6, " ", "x"), (None, "ab", "x"), (7, "a b", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    for content_hash in (exact_dedup.md5_128, lambda text: F.lit(b"same")):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
               for r in exact_dedup.duplicate_groups(docs, content_hash=content_hash).collect()}
        assert got == {5: (9, 4, False), 3: (9, 4, False), 9: (9, 4, True), None: (9, 4, False), 4: (4, 1, True),
                       1: (6, 3, False), 2: (6, 3, False), 6: (6, 3, True), 7: (7, 1, True)}


def test_exact_filter_keeps_one_row_per_text(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (None, "a", "z"), (3, "b", "x")], DOCS)
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.dropDuplicates().filter("not doc_id <=> 2").collect()))
    assert exact_dedup.without_duplicates(docs.limit(0)).count() == 0


def test_exact_groups_match_brute_force(spark):
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices(["a", "b", " ", "\n", "é", "\u00a0"], k=draw.randrange(5))), "x") for i in range(300)]
    rows += [(i, None, "x") for i in range(400, 405)] + [(500, "long " * 50_000, "x"), (501, "long" * 50_000, "x")]
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    docs = spark.createDataFrame(rows, DOCS)
    for content_hash in (exact_dedup.md5_128, lambda text: F.substring(F.unhex(F.md5(text)), 1, 1)):
        got = exact_dedup.duplicate_groups(docs, content_hash=content_hash).collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_rows_without_an_id_all_stay(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (5, "b", "x"), (5, "b", "x")], DOCS)
    assert sorted(str(r.doc_id) for r in exact_dedup.without_duplicates(docs).collect()) == ["5", "None", "None"]


def plain_simhash(text, words=4):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    draw = random.Random(1)
    base = [" ".join(draw.choice("Red green blue Ünal black white".split()) + str(draw.randrange(30)) for _ in range(90))
            for _ in range(12)]
    texts = [None, "", " \t", "one", "one two three", *base, *(b + f" {i}" for i, b in enumerate(base * 3)), base[0]]
    docs = spark.createDataFrame([(i * 3 % 101, t, "x") for i, t in enumerate(texts)], DOCS)
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(prints, linked)
    got = {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    left = simhash_dedup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(want.values())


def test_near_fingerprints_finds_every_pair(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for bits in range(1, 8):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - 2 ** 64 if v >> 63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 4}
    table = spark.createDataFrame([(v,) for v in signed], "fp long")
    for segments in (2, 3, 5):
        assert {tuple(r) for r in simhash_dedup.near_fingerprints(table, 4, segments).collect()} == want


def test_more_fingerprints_get_wider_segments():
    assert [simhash_dedup.best_segments(10 ** k) for k in (0, 5, 10)] == [3, 3, 2]
    assert all(simhash_dedup.best_segments(10 ** 9, bits) > 1 for bits in range(8))


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(5000)}"
    shared = [[word() for _ in range(n)] for n in (12, 14, 20, 33)]
    texts = []
    for _ in range(40):
        words = [word() for _ in range(draw.randrange(60))]
        for part in draw.sample(shared, draw.randrange(3)):
            at, cut = draw.randrange(len(words) + 1), draw.randrange(4)
            words[at:at] = part[cut:]
        texts.append(" ".join(words))
    rows = [*enumerate(texts), (90, None), (91, ""), (None, texts[0]), (92, texts[5].upper()), (93, "same word " * 40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    seen: dict[tuple, set] = {}
    split = {i: (t or "").lower().split() for i, t in rows if i is not None}
    for i, words in split.items():
        for at in range(len(words) - 11):
            seen.setdefault(tuple(words[at:at + 12]), set()).add(i)
    want = {(i, at + k) for i, words in split.items() for at in range(len(words) - 11)
            if min(seen[tuple(words[at:at + 12])]) < i for k in range(12)}
    found = passages.repeated_passages(docs, min_words=12).collect()
    assert want and {(r.doc_id, r.start_word + k) for r in found for k in range(r.n_words)} == want
    assert all(r.first_id < r.doc_id and r.n_words >= 12 for r in found)

    left = passages.without_repeats(docs, min_words=12)
    assert left.columns == docs.columns
    for row in left.collect():
        if row.doc_id in split:
            assert row.text is None or row.text.lower().split() == [
                w for at, w in enumerate(split[row.doc_id]) if (row.doc_id, at) not in want]


def test_cut_words_leaves_the_rest_as_it_is():
    assert passages.cut_words(" a  b\tc\nd ", [(1, 2)]) == " a  d "
    assert passages.cut_words("a b", [(0, 1), (0, 2)]) == ""


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(15, 12))
    points = [c + draw.normal(size=12) * spread for c in centres for spread in (0, 0, 0.03, 0.05, 0.08, 0.1)]
    rows = [(1000 - i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(1, None, 0), (2, [0.0] * 12, 0), (3, [float("nan")] * 12, 0), (4, rows[0][1], None), (5, [1.0, 2.0], 0),
           (6, [2.0, 4.0], 0), (7, [float("inf")] * 12, 0), (8, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = {i: (np.array(p) / np.linalg.norm(p), label) for i, p, label in [*rows, *odd[4:6]]}
    linked = [(a, b) for a, (x, k) in unit.items() for b, (y, m) in unit.items()
              if a < b and k == m and len(x) == len(y) and x @ y >= 0.98]
    ids = [r[0] for r in rows + odd]
    want = components(ids, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(table).collect()}
    assert got == {i: (sum(i in pair for pair in linked), want[i], want[i] == i) for i in ids}
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0
