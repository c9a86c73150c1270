"""Text extraction, language, encoding, scoring, packing and sharding on small tables."""

from __future__ import annotations

import math
import os
import pickle
import random
import time
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonekit.llm import class_language_model as lm
from zonekit.llm import html_text, language_id, packing, sentence_pieces, sharding

DOCS = "doc_id long, text string, size string"  # an extra column with a clashing name
ODD_TEXTS = [None, "", " ", "a", "Ünï  çødé\t日本語 \U0001F600", "x" * 3000, "word " * 4000, "<|endoftext|> <s> a</s>", "a"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "s")], DOCS)


def page(n, article, extra=""):
    return (f"<html><head><title>t{n}</title><script>var a='</p>';</script></head><body class='has-sidebar'>"
            f"<nav><a>menu {n}</a></nav><div class='box'>Read our terms</div><main><p>{article}</main>"
            f"<div class='comments'><p>reader {n}</p></div>{extra}<footer>f {n}</footer></body></html>")


def test_page_text_leaves_out_template_and_boilerplate(spark):
    rows = [(n, f"https://a.example.org/{n}", page(n, f"One <b>bo</b>ld {n} &amp;\n more<br>end<p>two")) for n in range(8)]
    rows += [(20, None, page(1, "alone")), (21, "https://b.example.org/", None), (22, "x", ""), (23, "y", "<p>open <i>text"),
             (24, "z", "<div>" * 3000 + "deep"), (25, "https://a.example.org/", "plain &lt;b&gt; text<!-- gone")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert [got[n] for n in range(8)] == [f"One bold {n} & more end two" for n in range(8)]
    assert [got[n] for n in range(20, 26)] == ["alone", "", "", "open text", "deep", "plain <b> text"]


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><div class='ad'>buy</div><article>kept</article></div>",
    "<div class='has-sidebar'><div>kept</div></div><div class='sidebar'>links</div>",
    "<div class='search'><main><p>kept</main></div>",
    "<article class='post category-advertising'>kept<div class='share'>post it</div></article>",
    "<article><section id='related-work'><h2 id='social-impact'>kept</h2></section><div id='related'>more</div></article>",
    "<main><article>kept</article><div class='comments'><article class='comment-body'>a reader</article></div></main>",
])
def test_class_words_never_drop_the_article(page):
    assert html_text.main_text(f"<body>{page}</body>") == "kept"


def test_end_tags_of_deep_elements_close_only_those():
    deep = "<div>" * 300 + "in" + "</div>" * 300
    assert html_text.main_text(f"<div><article>a{deep}<p>after</article></div><p>outside") == "a in after"
    advert = "<div>" * 150 + f"<div class='ad'>{deep} advert</div>" + "</div>" * 150
    assert html_text.main_text(f"<article>a{advert}<p>after</article>") == "a after"
    nested = html_text.outline(html_text.parse("<div class='ad'>" * 3000 + "<article>in</article>"))
    assert pickle.loads(pickle.dumps(html_text.merge(nested, nested))).pages == 2


def test_constant_nodes_of_a_host_are_template():
    body = "<body><div class='box'>Same everywhere</div><p>{}</p></body>"
    slots = [html_text.outline(html_text.parse(body.format(n))) for n in range(6)]
    wrapper = slots[0]
    for slot in slots[1:]:
        wrapper = html_text.merge(wrapper, slot)
    constant = frozenset(html_text.template(wrapper))
    assert html_text.main_text(body.format("new"), constant) == "new"
    assert html_text.main_text(body.format("new")) == "Same everywhere new"


def test_language_of_held_out_texts(spark):
    said = {"en": "the house and the garden were green", "de": "das haus und der garten waren grün",
            "fr": "la maison et le jardin étaient verts"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), k) for i in range(30) for k, t in said.items()]
    model = language_id.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    asked = [("the greenhouse", "en"), ("gartenhaus", "de"), ("jardinière", "fr"), (None, "und"), ("", "und"), ("12 - ²", "und")]
    docs = spark.createDataFrame(asked, "text string, lang string")
    found = language_id.with_language(docs, model).collect()
    assert [r.lang_pred.lang for r in found] == [lang for _, lang in asked]
    assert all(0 <= r.lang_pred.score <= 1 for r in found)
    assert language_id.with_known_language(docs).columns == docs.columns
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.with_known_language(unlabelled).count() == len(asked)


def test_words_are_spelled_out_as_by_plain_recursion(monkeypatch):
    texts = {"en": "the house the hat a thin thing", "da": "huset er hvidt og tag"}
    counts = pd.concat(language_id._count(iter([pd.DataFrame({"lang": list(texts), "text": list(texts.values())})])))
    counts["total"] = counts.groupby(["lang", "kind"])["n"].transform("sum")
    monkeypatch.setattr(language_id, "PART_WORDS", 3)
    monkeypatch.setattr(language_id, "SCORED_CELLS", 8)  # the table of scored words is emptied again and again
    model = language_id.LanguageModel(counts)

    def chance(grams, gram):
        if not gram:
            return language_id.UNSEEN_CHARACTER
        after = [n for g, n in grams.items() if g[:-1] == gram[:-1]]
        if len(gram) == 1:
            return max(grams.get(gram, 0) / sum(after), language_id.UNSEEN_CHARACTER)
        if not after:
            return chance(grams, gram[1:])
        return (grams.get(gram, 0) + len(after) * chance(grams, gram[1:])) / (sum(after) + len(after))

    def score(lang, word):
        items = {kind: dict(zip(rows["item"], rows["n"])) for kind, rows in counts[counts["lang"] == lang].groupby("kind")}
        if word in items["word"]:
            return math.log(items["word"][word] / sum(items["word"].values()))
        padded = f" {word} "
        return math.log(language_id.UNSEEN_WORD) + sum(
            math.log(chance(items["gram"], padded[max(0, end - language_id.LONGEST_GRAM):end]))
            for end in range(2, len(padded) + 1))

    for text in ("the", "hus", "than hatte \u00e6 the x than", "\U0001d4d0 hvid thing thing og huse"):
        totals = {lang: sum(score(lang, word) for word in text.split()) for lang in texts}
        best = max(sorted(totals), key=totals.get)
        share = 1 / sum(math.exp(t - totals[best]) for t in totals.values())
        assert model.predict(text) == (best, pytest.approx(share))


def test_a_label_with_two_short_rows_wins_no_other_texts(spark):
    said = {"en": "the house and the garden were green while we stood near the old river",
            "de": "das haus und der garten waren grün als wir an dem alten fluss standen"}
    rows = [(" ".join(np.random.default_rng(i).permutation(t.split())), k) for i in range(30) for k, t in said.items()]
    model = language_id.train(spark.createDataFrame([*rows, ("huset er rødt", "da"), ("vi går hjem", "da")], "text string, lang string"))
    assert [model.predict(t)[0] for t, _ in rows] == [lang for _, lang in rows]
    assert model.predict("the greenhouse and the river")[0] == "en"
    assert model.predict("vi går")[0] == "da"


def test_pieces_match_the_library_and_cover_the_text(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentence_pieces.encode_pieces(odd_docs, path).collect():
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        want, offsets = library.encode(text, add_bos=True, add_eos=True), np.frombuffer(row.offsets, "<u4")
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.decoded == library.decode(want)
        assert len(offsets) == len(want) + 1 and (np.diff(offsets.astype(int)) >= 0).all()
        assert offsets[0] == 0 and offsets[-1] == len(text.encode())


def test_character_map_replaces_the_longest_match():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False,
                                                    remove_extra_whitespaces=False, escape_whitespaces=False)
    proto = sentence_pieces.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    rules = sentence_pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("plain", "ﬁne ① ㍿", "éa", "가가", "​\x07", ""):
        mapped, origins = rules.apply(text.encode())
        want, where = library.normalize(text, with_offsets=True)
        assert mapped.decode() == want
        starts = np.cumsum([0, *(len(c.encode()) for c in want)])[:-1]
        assert [int(origins[i]) for i in starts] == [len(text[:k].encode()) for k in where[:-1]]


def test_packing_places_every_token_once(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd_docs, path, capacity=256, with_ids=True, group_pieces=4).collect()
    sequences: dict[int, list] = {}
    documents: dict[int, list] = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        documents.setdefault(row.doc_id, []).append((row.start, row.ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        ids = np.frombuffer(b"".join(p for _, p in sorted(documents[i])), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = np.random.default_rng(5).integers(1, 101, 2000)
    sequence, offset = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):  # brute force
        fits = [r for r in room if r >= lengths[i]]
        tightest = min(fits) if fits else 100
        assert 100 - offset[i] == tightest
        if fits:
            room.remove(tightest)
        room.append(tightest - lengths[i])
    assert sequence.max() + 1 == len(room)


def test_scores_match_the_model_and_the_unigram_baseline(spark, odd_docs):
    texts = [f"The cat {w} on the mat {i}" for i in range(20) for w in ("sat", "lay", "sat")]
    train = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for known in (5, 1000):  # rare words joined, or all sent along
        model = lm.train(train, known_words=known, classes=4)
        counts = Counter(w for t in [*texts, None] for w in lm.tokens((t or "").encode()))
        total, kinds = counts.total(), len(counts)
        assert (model.tokens, model.types) == (total, kinds)
        for row in lm.score_texts(odd_docs, model, carry=["doc_id"]).collect():
            text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
            words = lm.tokens(text.encode())
            assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
            want = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
            assert math.isclose(row.base_score, want, rel_tol=1e-9) and row.score < 0
        assert np.allclose((10 ** model.step).sum(axis=1), 1)
        assert np.allclose(np.bincount(model.class_of, 10 ** model.in_class)[np.unique(model.class_of)], 1)


def test_exchange_finds_alternating_classes():
    bigrams = np.zeros((8, 8))
    bigrams[:4, 4:] = bigrams[4:, :4] = np.random.default_rng(6).integers(5, 50, (4, 4))
    of = lm.exchange_classes(bigrams, classes=2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_words_beyond_the_single_moves_choose_their_class_by_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(lm, "SINGLE_MOVES", 9)
    draw = random.Random(8)
    things, deeds = [f"n{i}{c}" for i, c in enumerate("abcdefghijkl")], [f"v{i}{c}" for i, c in enumerate("abcdefghijkl")]
    texts = [" ".join(w for _ in range(9) for w in (draw.choice(things), draw.choice(deeds))) for _ in range(60)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    model = lm.train(train, classes=3)
    of = dict(zip(model.codes.known, model.class_of))
    kinds = [{of[w.encode()] for w in words} for words in (things, deeds)]
    assert [len(k) for k in kinds] == [1, 1] and kinds[0] != kinds[1]


def test_models_of_tied_words_and_of_no_text(spark):
    tied = spark.createDataFrame([("a b c d",), ("e f g h",)], "text string")
    for texts, known in ((tied, 0), (tied, 3), (tied.limit(0), 5)):
        found = lm.score_texts(tied, lm.train(texts, known_words=known, classes=2)).collect()
        assert len(found) == 2 and all(math.isfinite(r.score) and r.n_tokens == 5 for r in found)
        assert lm.score_texts(tied.limit(0), lm.train(texts, known_words=known, classes=2)).count() == 0


def test_shards_are_balanced_and_gapless(spark):
    draw = np.random.default_rng(7)
    sizes = draw.integers(1, 200, 3000).tolist()
    rows = [(i, 0 if i % 3 == 0 else int(draw.integers(-9, 10 ** 6)), n) for i, n in enumerate(sizes)]  # a third share a key
    table = spark.createDataFrame([*rows, (None, None, 5)], "id long, key long, bytes long")
    found = sharding.balanced_shards(table, 4, "id", F.coalesce("key", F.lit(0)), F.col("bytes"), ranges=32).collect()
    assert len(found) == len(rows) + 1
    for shard in range(4):
        part = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - sum(sizes) / 4) < 0.02 * sum(sizes) / 4 + 400
    empty = sharding.balanced_shards(table.limit(0), 4, "id", F.col("key"), F.col("bytes"))
    assert empty.count() == 0


def test_ranges_begin_at_their_splitters(spark):
    draw = random.Random(9)
    keys = [(draw.randrange(-20, 20), draw.randrange(3)) for _ in range(200)]
    for n in (0, 1, 2, 3, 17, 30):
        cuts = sorted(draw.sample(sorted(set(keys)), n))
        found = spark.createDataFrame(keys, "key long, tie long").select("key", "tie", sharding._range_of(cuts).alias("r"))
        assert all(r.r == bisect_right(cuts, (r.key, r.tie)) for r in found.collect())


def pages_of(articles):
    """Made-up pages of one host: each article in its own layout, beside a box that all share."""
    box = "<div class=about>We write about gardens.</div>"
    return [(i, f"https://host.example/{i}", f"<body>{box}{article}</body>") for i, article in enumerate(articles)]


def test_an_article_under_several_addresses_is_no_template(spark):
    news = [f"<article><p>News {i} tells of something else {i * 7}.</p></article>" for i in range(40)]
    copied = ["<article class='post recipes'><p>One long story that five addresses serve.</p><table><tr><td>Flour</table></article>"] * 5
    near = [f"<article class=near><p>The same long report stands here again.</p><div class=day>Day {i}</div></article>" for i in range(6)]
    rows = pages_of(news + copied + near)
    read = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {read[i] for i in range(40, 45)} == {"One long story that five addresses serve. Flour"}
    assert read[3] == "News 3 tells of something else 21." and read[46] == "The same long report stands here again. Day 1"
    only = html_text.extract_text(spark.createDataFrame(pages_of(near), "page_id long, url string, html string")).collect()
    assert all("The same long report stands here again." in r.text for r in only)


def test_host_wide_boxes_go_and_stories_beside_teasers_stay(spark):
    plain = [f"<div class=story><p>Story {i} has much to say, and it says so at length {i}.</p></div>" for i in range(12)]
    rows = pages_of(plain)
    read = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in read} == {f"Story {i} has much to say, and it says so at length {i}." for i in range(12)}
    teaser = f"<div>{'The whole story. ' * 9}</div><article>Read this too</article>"
    assert html_text.main_text(teaser).startswith("The whole story.")


def test_unclosed_tags_take_linear_time():
    for bad in ("<a ", "<!", "<a '", '<a "x ', "<div", "</p"):
        begin = time.process_time()
        html_text.main_text(bad * (10 ** 6 // len(bad)))
        assert time.process_time() - begin < 5


def test_repeated_texts_do_not_remove_a_language(spark):
    rows = [("the house is red and the sky is blue", "en")] * 400 + [("das Haus ist rot und der Himmel ist blau", "de")] * 400
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=40)
    assert model.languages == ["de", "en"] and model.predict("the sky")[0] == "en"


@pytest.mark.parametrize("operator", [
    lambda docs: language_id.with_known_language(docs), lambda docs: html_text.extract_text(docs.withColumn("html", docs.text).withColumn("url", docs.text)),
    lambda docs: sentence_pieces.encode_pieces(docs, "piece_bpe_32k.model")])
def test_operators_take_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
