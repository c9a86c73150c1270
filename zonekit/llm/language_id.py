"""Language identification that looks at words first and backs off to characters.

A word scores each language that has it by its log frequency there.  In a
language without it, the word is spelled out: each character is as likely as
that language's n-grams make it after those before, from the longest n-gram
down to single characters, with one floor for all languages.  The model is small
(the most frequent words and n-grams, each only for the languages that have
it), so it is broadcast; prediction is one pass over whole texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonekit.llm.common import hash_remainder, python_ready, table

TRAINING_ROWS = 4000  # per language, about: a bounded random sample of its labelled rows
MODEL_WORDS = 20000  # per language
MODEL_GRAMS = 20000  # per language, over all lengths
LONGEST_GRAM = 4
# The same for every language, so that one with little text gains nothing from what it lacks.
UNSEEN_WORD = 0.1  # share of words that a language has not seen
UNSEEN_CHARACTER = 1e-5  # chance of a character that a language has not seen
SCORED_CELLS = 1_000_000  # scores of words already met, in each Python worker
PART_WORDS = 10_000  # words of a text scored at a time
UNKNOWN = "und"
LEAST_SCORE = 0.5  # below it no language is likelier than all others together

WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for w in WORD.finditer(text or "") for c in w.group())


def _grams(word: str) -> Iterator[str]:
    padded = f" {word} "
    for n in range(1, LONGEST_GRAM + 1):
        for at in range(len(padded) - n + 1):
            yield padded[at:at + n]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: dict[str, Counter] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for lang, found in seen.items():
            grams: Counter = Counter()
            for word, n in found.items():
                for gram in _grams(word):
                    grams[gram] += n
            for kind, items in (("word", found), ("gram", grams)):
                if items:
                    yield pd.DataFrame({"lang": lang, "kind": kind, "item": list(items), "n": list(items.values())})
        seen.clear()

    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = seen.setdefault(lang, Counter())
            for text in texts:
                found.update(words(text))
        if sum(map(len, seen.values())) > 200_000:
            yield from counted()
    yield from counted()


class _Entries:
    """Values of some languages per item; an item takes room only for the languages it has."""

    def __init__(self, items: np.ndarray, langs: np.ndarray, values: np.ndarray, size: int):
        order = np.argsort(items, kind="stable")
        self.langs, self.values = langs[order].astype(np.int32), values[order]
        # One item more, without entries, stands for everything unknown.
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(items, minlength=size + 1))])

    def of(self, items: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """``(places in items, languages)`` and the value of each."""
        first, counts = self.starts[items], self.starts[items + 1] - self.starts[items]
        places = np.repeat(np.arange(len(items)), counts)
        entries = np.arange(len(places)) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return (places, self.langs[entries]), self.values[entries]


class LanguageModel:
    """Log probabilities per language; built from ``(lang, kind, item, n, total)`` rows.

    Its size follows the words and n-grams kept.  Scores of words already met
    stay in a table of at most ``SCORED_CELLS`` numbers, emptied when full.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        if not self.languages:
            return
        self._learn_grams(counts[counts["kind"] == "gram"])
        rows = counts[counts["kind"] == "word"]
        codes, items = pd.factorize(rows["item"])
        self.words = {item: i for i, item in enumerate(items)}
        logs = np.log(rows["n"].to_numpy(float) / rows["total"].to_numpy(float))
        self.word_logs = _Entries(codes, self._columns(rows), logs, len(items))
        self.scored: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def _columns(self, rows: pd.DataFrame) -> np.ndarray:
        return rows["lang"].map({lang: i for i, lang in enumerate(self.languages)}).to_numpy(np.int64)

    def _learn_grams(self, rows: pd.DataFrame) -> None:
        """Each n-gram's last character given those before it, in every language that has it.

        Witten-Bell smoothing: ``gram_left`` is the share that an n-gram leaves
        to the shorter ones when it is followed by something rare or new.
        """
        rows = pd.DataFrame({"item": rows["item"], "lang": self._columns(rows), "n": rows["n"].astype(float)})
        rows["before"] = rows["item"].str[:-1]
        after = rows.groupby(["before", "lang"])["n"].agg(["sum", "count"]).reset_index()
        rows = rows.merge(after, on=["before", "lang"])
        single = rows["before"] == ""
        chance = rows["n"] / (rows["sum"] + rows["count"].where(~single, 0))
        chance = chance.where(~single, chance.clip(lower=UNSEEN_CHARACTER))
        codes, items = pd.factorize(pd.concat([rows["item"], after["before"], pd.Series([""])]))
        ends, befores = codes[:len(rows)], codes[len(rows):-1]
        self.no_gram, self.empty_gram = len(items), codes[-1]
        self.gram_chance = _Entries(ends, rows["lang"].to_numpy(), chance.to_numpy(), len(items))
        follows = (after["before"] != "").to_numpy()
        left = (after["count"] / (after["sum"] + after["count"])).to_numpy()
        self.gram_left = _Entries(befores[follows], after["lang"].to_numpy()[follows], left[follows], len(items))
        # An n-gram is found by the one before its last character, and that character.
        before = pd.Series(befores, after["before"]).groupby(level=0).first()
        keys = before[rows["before"]].to_numpy(np.int64) << 21 | rows["item"].str[-1].map(ord).to_numpy(np.int64)
        self.gram_keys, first = np.unique(keys, return_index=True)
        self.gram_codes = ends[first]

    def _longer(self, before: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The n-grams made of those ``before`` and one character each, or ``no_gram``."""
        keys = before << 21 | characters
        at = np.minimum(np.searchsorted(self.gram_keys, keys), len(self.gram_keys) - 1)
        return np.where(self.gram_keys[at] == keys, self.gram_codes[at], self.no_gram)

    def _spelled(self, words: Sequence[str]) -> np.ndarray:
        """Each word's score in every language, from its characters and the space after it."""
        text = " " + " ".join(words) + " "  # no n-gram reaches over a space, so words don't mix
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        grams = self._longer(np.full(len(text), self.empty_gram), characters)
        chance = np.full((len(text), len(self.languages)), UNSEEN_CHARACTER)
        where, known = self.gram_chance.of(grams)
        chance[where] = known
        for _ in range(1, LONGEST_GRAM):
            before = np.concatenate([[self.no_gram], grams[:-1]])
            where, left = self.gram_left.of(before)
            chance[where] *= left
            grams = self._longer(before, characters)
            where, known = self.gram_chance.of(grams)
            chance[where] += known
        starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        return np.add.reduceat(np.log(chance[1:]), starts) + math.log(UNSEEN_WORD)

    def _scores(self, found: list[str]) -> np.ndarray:
        """The scores of at most ``PART_WORDS`` words, a row each."""
        new = [w for w in dict.fromkeys(found) if w not in self.scored]
        if len(self.scored) + len(new) > len(self.scores):
            room = max(PART_WORDS, SCORED_CELLS // len(self.languages))
            self.scored, self.scores = {}, np.zeros((room, len(self.languages)))
            new = list(dict.fromkeys(found))
        for at in range(0, len(new), 1000):
            part = new[at:at + 1000]
            scores = self._spelled(part)
            where, logs = self.word_logs.of(np.array([self.words.get(w, len(self.words)) for w in part]))
            scores[where] = logs
            first = len(self.scored)
            self.scores[first:first + len(part)] = scores
            self.scored.update(zip(part, range(first, first + len(part))))
        return self.scores[[self.scored[w] for w in found]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood; ties go to the first by name."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        found, total = words(text), np.zeros(len(self.languages))
        for at in range(0, len(found), PART_WORDS):
            total += self._scores(found[at:at + PART_WORDS]).sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on rows with a language label; about ``rows_per_language`` of each are drawn, row by row.

    The counts of the sample are aggregated in Spark; only the most frequent
    words and n-grams of each language reach the driver.
    """
    python_ready(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                           F.rand(seed=1).alias("draw")).filter("lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel(pd.DataFrame({"lang": [], "kind": [], "item": [], "n": [], "total": []}))
    limits = F.create_map(*(F.lit(x) for k, n in sizes.items()
                            for x in (k, min(1.0, rows_per_language / n))))
    sample = rows.filter(F.col("draw") < limits[F.col("lang")]).select("lang", "text")
    counts = (sample.mapInPandas(_count, "lang string, kind string, item string, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    by_kind = Window.partitionBy("lang", "kind")
    top = (counts.withColumn("total", F.sum("n").over(by_kind))
           .withColumn("place", F.row_number().over(by_kind.orderBy(F.desc("n"), "item")))
           .filter(F.col("place") <= F.when(F.col("kind") == "word", MODEL_WORDS).otherwise(MODEL_GRAMS)))
    return LanguageModel(top.drop("place").toPandas())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                  name: str = "lang_pred") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang`` and ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0.
    """
    spark = docs.sparkSession
    python_ready(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(name, predict(F.col(text)))


def with_known_language(docs: DataFrame, text: str = "text", lang: str = "lang",
                        least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without texts in no known language.

    Those are null texts, texts without a single letter, and texts that no
    language explains better than all others together (``least_score``).

    The model learns from the rows that have a label in ``lang``; columns do
    not change.  If no row has a label, nothing can be told and all rows stay.
    """
    model = train(docs, text, lang)
    if not model.languages:
        return docs
    found = with_language(docs, model, text, "_found_language")
    known = (F.col("_found_language.lang") != UNKNOWN) & (F.col("_found_language.score") >= least_score)
    return found.filter(known).drop("_found_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.coalesce(hash_remainder("doc_id", 4) == 2, F.lit(False)))
    found = with_language(docs.select("doc_id", "held_out", "text"), train(docs.filter("not held_out")), name="found")
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
