"""A class-based bigram language model with classes found by exchange clustering.

The probability of a word given the one before is the probability of its class
after the previous word's class, times that of the word within its class.
Classes come from Brown's criterion: units move from class to class as long as
that raises the likelihood of the training text.

The exchange runs in two parts.  The most frequent words, and all others grouped
by their ending, move one at a time.  Then every known word leaves its ending's
group: in each round Spark sums the classes before and after every word over the
whole corpus, and all words pick the class that suits their neighbours best at
once.  Words too rare to be sent to every task, and words never seen, have the
class of their ending.

Word counts, bigrams and scores cover the whole corpus and are computed in Spark;
only tables of bounded size (classes and the known words) pass through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.common import hash_remainder, python_ready, staged, table

CLASSES = 64
SINGLE_MOVES = 600  # most frequent words, moved one at a time
ENDING_UNITS = 400
ENDING_CHARACTERS = 3
KNOWN_WORDS = 200_000  # sent to every task; counts of rarer words are joined
SWEEPS = 10
ROUNDS = 1  # in which all other known words move at once; a second gains next to nothing
CHUNK_TOKENS = 4096
END = b""  # the token after a text's last word


def tokens(text: bytes | None) -> list[bytes]:
    """Words (runs without ASCII white space, A-Z lower-cased), then one end token."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def _texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[list[bytes]]:
    return (tokens(text.as_py()) for text in batch.column(column).cast(pa.binary()))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all of ``texts (text)``."""

    def packed(seen: Counter) -> pa.RecordBatch:
        words = pa.array(seen.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for found in _texts(batch):
                seen.update(found)
            if len(seen) > 500_000:
                yield packed(seen)
                seen.clear()
        yield packed(seen)

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, from ``bigrams[u, v]``, how often unit ``v`` follows ``u``.

    Starts with units dealt out by frequency.  Each is then moved to the class
    that gives the training text the highest likelihood, until none moves.
    """
    bigrams = bigrams.astype(np.float64)
    units, size = len(bigrams), bigrams.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    of = np.empty(units, np.int64)
    of[order] = np.arange(units) % classes
    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member

    def entropy(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for u in order:
            after, before = bigrams[u] @ member, bigrams[:, u] @ member
            own, old = bigrams[u, u], of[u]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            left, right = table.sum(axis=1), table.sum(axis=0)
            # Likelihood gained by joining each class: its row, its column, their crossing, its totals.
            rows, columns = entropy(table + after) - entropy(table), entropy(table.T + before) - entropy(table.T)
            diagonal = table.diagonal()
            cross = entropy(diagonal + after + before + own) - entropy(diagonal)
            gain = (rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=1) - columns.diagonal() + cross
                    - entropy(left + after.sum() + own) + entropy(left)
                    - entropy(right + before.sum() + own) + entropy(right))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[u, old], member[u, new], of[u] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return of


@dataclass
class Codes:
    """A number for every word: its own if known, else its ending's, else the last one."""

    known: list[bytes]
    endings: list[str]

    @property
    def count(self) -> int:
        return len(self.known) + len(self.endings) + 1

    @cached_property
    def _places(self) -> tuple[dict[bytes, int], dict[str, int]]:
        return ({w: i for i, w in enumerate(self.known)},
                {e: i for i, e in enumerate(self.endings, len(self.known))})

    def of_ending(self, word: bytes) -> int:
        return self._places[1].get(word.decode("utf-8")[-ENDING_CHARACTERS:], self.count - 1)

    def of(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self._places[0].get, words, repeat(-1)), np.int64, len(words))
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = self.of_ending(words[i])
        return found


def _encoded(texts: DataFrame, codes: Codes) -> DataFrame:
    """All texts as word codes, in chunks that begin with the last token of the one before.

    Every text ends with the end token, which also stands before its first word,
    so texts simply follow each other.
    """
    shared = texts.sparkSession.sparkContext.broadcast(codes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        end = codes.of([END])
        for batch in batches:
            row = np.concatenate([end, *map(codes.of, _texts(batch))]).astype(np.int32)
            chunks = [row[i:i + CHUNK_TOKENS + 1].tobytes() for i in range(0, len(row) - 1, CHUNK_TOKENS)]
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary())], ["codes"])

    return staged(texts.mapInArrow(encode, "codes binary"), "word-codes")


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every token's code beside that of the next token, batch by batch."""
    for batch in batches:
        chunks = [np.frombuffer(c.as_buffer(), np.int32) for c in batch.column("codes")]
        if chunks:
            yield np.concatenate([c[:-1] for c in chunks]), np.concatenate([c[1:] for c in chunks])


def _group_bigrams(encoded: DataFrame, group: np.ndarray, size: int) -> np.ndarray:
    """How often a word of one group follows a word of another; ``group`` has each code's."""
    shared = encoded.sparkSession.sparkContext.broadcast(group)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, cells = shared.value, np.zeros(size * size, np.int64)
        for left, right in _steps(batches):
            cells += np.bincount(group[left] * size + group[right], minlength=size * size)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(cells[used])], ["cell", "n"])

    found = encoded.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(size * size, np.int64)
    cells[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return cells.reshape(size, size)


def _best_classes(encoded: DataFrame, class_of: np.ndarray, follows: np.ndarray, first: int, last: int) -> np.ndarray:
    """``class_of`` after the words ``first`` to ``last - 1`` each chose a class, all at once.

    A word takes the class under which its neighbours' classes are likeliest:
    what the training text's likelihood gains, to first order, by the move.
    """
    classes = len(follows)
    after = np.log(follows + 0.5) - np.log(follows.sum(axis=1, keepdims=True) + 0.5 * classes)
    before = np.log(follows + 0.5) - np.log(follows.sum(axis=0, keepdims=True) + 0.5 * classes)
    gains = np.concatenate([after.T, before])  # a neighbour's side and class, by the word's class
    shared = encoded.sparkSession.sparkContext.broadcast((class_of, gains))

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, at = np.unique(np.concatenate([np.zeros(0, np.int64), *(k for k, _ in parts)]), return_inverse=True)
        n = np.bincount(at, np.concatenate([np.zeros(0), *(n for _, n in parts)]), len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array((keys // (2 * classes)).astype(np.int32)),
                                           pa.array((keys % (2 * classes)).astype(np.int32)), pa.array(n)],
                                          ["word", "beside", "n"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, parts = shared.value[0], []
        for left, right in _steps(batches):
            for words, beside in ((left, class_of[right]), (right, class_of[left] + classes)):
                moving = (words >= first) & (words < last)
                parts.append(np.unique(words[moving].astype(np.int64) * 2 * classes + beside[moving], return_counts=True))
            if sum(len(k) for k, _ in parts) > 3_000_000:
                yield summed(parts)
                parts.clear()
        yield summed(parts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value[1]
        for batch in batches:
            found = batch.column("found")
            counts = np.zeros((batch.num_rows, 2 * classes))
            rows = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            cells = found.flatten()
            counts[rows, cells.field("beside").to_numpy()] = cells.field("n").to_numpy()
            best = (counts @ gains).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best)], ["word", "class"])

    # Already summed by task, so one shuffle by word serves both groupings.
    counts = (encoded.mapInArrow(neighbours, "word int, beside int, n long").repartition("word")
              .groupBy("word", "beside").agg(F.sum("n").alias("n")))
    each = counts.groupBy("word").agg(F.collect_list(F.struct("beside", "n")).alias("found"))  # two rows a class at most
    chosen = each.mapInArrow(choose, "word int, class int").toPandas()
    moved = class_of.copy()
    moved[chosen["word"].to_numpy()] = chosen["class"].to_numpy()
    return moved


@dataclass
class Model:
    """Bounded tables of the model; counts of rare words stay in ``vocabulary``.

    Absolute discounting: what seen words give up is the probability of meeting
    an unseen one with their ending, which counts as one event, whatever the word.
    """

    codes: Codes
    known_counts: np.ndarray
    class_of: np.ndarray  # by code
    step: np.ndarray  # log10 probability of a class after a class, and of a code in its class
    in_class: np.ndarray
    ending_weight: np.ndarray  # by ending: of all its rare and unseen words, and of the unseen alone
    ending_unseen: np.ndarray
    discount: float
    tokens: int
    types: int
    vocabulary: DataFrame | None


def train(texts: DataFrame, known_words: int = KNOWN_WORDS, classes: int = CLASSES, rounds: int = ROUNDS) -> Model:
    """Fit the model on all of ``texts (text)``; null counts as empty."""
    python_ready(texts.sparkSession)
    vocabulary = staged(count_words(texts), "vocabulary")
    totals = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1),
                            F.count_if(F.col("n") == 2)).first()
    # The most frequent words, by the lowest count that leaves no more than wanted.
    sizes = vocabulary.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(known_words).toPandas()
    fitting = sizes["n"][sizes["words"].cumsum() <= known_words]
    frequent = vocabulary.filter(F.col("n") >= int(fitting.min()) if len(fitting) else F.lit(False)).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    known, counts = [w.encode() for w in frequent["word"]], frequent["n"].to_numpy(np.int64)
    by_ending = vocabulary.groupBy(F.right("word", F.lit(ENDING_CHARACTERS)).alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"))
    endings = by_ending.orderBy(F.desc("types"), "ending").limit(ENDING_UNITS).toPandas()
    codes = Codes(known, list(endings["ending"]))
    encoded = _encoded(texts, codes)

    # Words moved one at a time are groups of their own, all others one group per ending.
    single, groups = min(SINGLE_MOVES, len(known)), len(endings) + 1
    ending_of = np.array([codes.of_ending(w) for w in known], np.int64) - len(known)
    group = np.concatenate([np.arange(single), single + ending_of[single:], single + np.arange(groups)])
    class_of = exchange_classes(_group_bigrams(encoded, group, single + groups), classes)[group]
    follows = _group_bigrams(encoded, class_of, classes)
    for _ in range(rounds if len(known) > single else 0):
        class_of = _best_classes(encoded, class_of, follows, single, len(known))
        follows = _group_bigrams(encoded, class_of, classes)

    share = (follows.sum(axis=0) + 1) / (follows.sum() + classes)
    kinds = np.maximum((follows > 0).sum(axis=1, keepdims=True), 1)  # Witten-Bell smoothing
    step = np.log10((follows + kinds * share) / (follows.sum(axis=1, keepdims=True) + kinds))
    discount = (totals[2] + 1) / (totals[2] + 2 * totals[3] + 2)
    tokens, types = (np.append(endings[c].to_numpy(np.int64), total - endings[c].sum())
                     for c, total in (("n", totals[0]), ("types", totals[1])))
    unseen = np.where(types > 0, discount * types, 1.0)
    rare = (tokens - np.bincount(ending_of, counts, groups)) - discount * (types - np.bincount(ending_of, minlength=groups))
    weight = np.concatenate([counts - discount, rare + unseen])
    in_class = np.log10(weight / np.bincount(class_of, weight)[class_of])
    return Model(codes, counts, class_of, step, in_class, rare + unseen, unseen, discount, totals[0], totals[1], vocabulary)


def score_texts(docs: DataFrame, model: Model, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Log10 probability of every text under the model, beside an add-one unigram baseline.

    Columns: ``carry``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score``, ``score`` and ``perplexity`` per token.
    """
    spark, carry = docs.sparkSession, carry or []
    slim = docs.select(*carry, F.col(text).alias("_text"))
    vocabulary, model.vocabulary = model.vocabulary, None  # the tables go to the tasks, the DataFrame stays
    shared = spark.sparkContext.broadcast(model)
    floor = float(np.log10(model.tokens + model.types + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = shared.value, TaskContext.get().partitionId() << 33
        known, base = len(m.codes.known), np.log10(m.known_counts + 1.0)
        start = m.class_of[m.codes.of([END])]
        for batch in batches:
            out: list[tuple] = []
            rare: list[tuple] = []
            for words in _texts(batch, "_text"):
                codes = m.codes.of(words)
                classes = m.class_of[codes]
                total = m.step[np.concatenate([start, classes[:-1]]), classes].sum() + m.in_class[codes].sum()
                missing = np.flatnonzero(codes >= known).tolist()
                out.append((row, len(words), len(words) - len(missing), float(base[codes[codes < known]].sum()), float(total)))
                # a word always has the same ending
                rare += [(row, w, e, n) for (w, e), n in Counter((words[i], int(codes[i]) - known) for i in missing).items()]
                row += 1
            places = pa.array([*range(len(out)), *[None] * len(rare)], pa.int64())
            columns = zip(*((r, None, None, n, k, b, s) for r, n, k, b, s in out),
                          *((r, w, u, n, None, None, None) for r, w, u, n in rare))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(places) for c in carry),
                                              *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = [*carry, "row", "word", "ending", "n", "known", "base", "score"]
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = ", ".join([*(f"`{c}` {dict(slim.dtypes)[c]}" for c in carry),
                        "row long, word binary, ending int, n long, known long, base double, score double"])
    parts = staged(slim.mapInArrow(score, schema), "scores")
    texts = parts.filter("word is null")
    seen = F.coalesce("seen", F.lit(0))
    sizes = F.broadcast(spark.createDataFrame(
        [(i, float(w), float(u)) for i, (w, u) in enumerate(zip(model.ending_weight, model.ending_unseen))],
        "ending int, weight double, unseen double"))
    chance = F.when(seen > 0, seen - model.discount).otherwise(F.col("unseen")) / F.col("weight")
    rare = (parts.filter("word is not null").select("row", F.decode("word", "UTF-8").alias("word"), "ending", "n")
            .join(vocabulary.select("word", F.col("n").alias("seen")), "word", "left").join(sizes, "ending")
            .groupBy("row").agg(F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("rare_known"),
                                F.sum(F.col("n") * F.log10(seen + 1)).alias("rare_base"),
                                F.sum(F.col("n") * F.log10(chance)).alias("rare_score")))
    model.vocabulary = vocabulary
    total = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return texts.join(rare, "row", "left").select(
        *carry, F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n") * floor).alias("base_score"),
        total.alias("score"), F.pow(F.lit(10.0), -total / F.col("n")).alias("perplexity"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(hash_remainder("doc_id", 7) == 2, F.lit(False)).alias("held_out"), "text")
    return score_texts(docs, train(docs.filter("not held_out").select("text")), carry=["doc_id", "held_out"])
