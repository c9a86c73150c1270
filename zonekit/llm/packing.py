"""Pack tokenised documents into fixed-length training sequences, best fit first.

Documents longer than a sequence are first cut into full windows; what remains
of each is one piece.  Pieces are packed in decreasing length, each into the
open sequence with the least room that still holds it.  A segment tree over
the remaining capacities finds that sequence in logarithmic time.  Pieces are
dealt at random to groups of bounded size, which pack independently; with
thousands of pieces a group wastes a sequence or two.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.common import python_ready, staged, table, tokenizer_file

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 4096

# How GPT-2 style pre-tokenisation splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class OpenSequences:
    """Open sequences by remaining capacity, with a search for the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(sequence, room)`` with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of every piece; no length may exceed ``capacity``."""
    open_sequences, count = OpenSequences(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_sequences.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        sequence[i], room = found
        offset[i] = capacity - room
        if room > length:
            open_sequences.add(found[0], room - length)
    return sequence, offset


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text under a byte-level BPE ``tokenizer.json``, no special tokens added.

    The vocabulary is run by tiktoken, which gives the same ids several times
    faster.  That needs ids in merge order, which is checked.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
    ids = [vocabulary[m.replace(" ", "")] for m in merges]
    if ids != sorted(ids) or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("not a byte-level BPE vocabulary with ids in merge order")
    ranks = {bytes(to_byte[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return bpe.encode(text, allowed_special="all")
        return bpe.encode_ordinary(text)

    return encode


def _pieces(batches: Iterator[pa.RecordBatch], encode: Callable[[str], list[int]], end_id: int,
            capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        out: dict[str, list] = {c: [] for c in ("row", "start", "length", "ids_crc32", "doc_tokens", "ids")}
        for row, text in enumerate(batch.column("text")):
            ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
            for start in range(0, len(ids), capacity):
                part = ids[start:start + capacity].tobytes()
                values = (row, start, len(part) // 4, zlib.crc32(part), len(ids), part if with_ids else None)
                for column, value in zip(out.values(), values):
                    column.append(value)
        arrays = {"doc_id": batch.column("doc_id").take(pa.array(out.pop("row"), pa.int64())),
                  "ids": pa.array(out.pop("ids"), pa.binary()), "draw": pa.array(draw.random(len(out["start"])))}
        arrays |= {c: pa.array(v, pa.int64()) for c, v in out.items()}
        yield pa.RecordBatch.from_pydict({c: arrays[c] for c in ("doc_id", *out, "ids", "draw")})


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                   end_id: int = 0, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where every token of every document goes: one row per piece.

    Columns: ``<id>``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    that sequence, and with ``with_ids`` the token ids as little-endian 32-bit
    integers.  Every document ends with ``end_id``; a null or empty text is
    that token alone.  ``tokenizer`` is the path of a byte-level BPE
    ``tokenizer.json`` on the driver.
    """
    spark = docs.sparkSession
    python_ready(spark)
    name = tokenizer_file(spark, tokenizer)
    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(named.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pieces(batches, load_encoder(SparkFiles.get(name)), end_id, capacity, with_ids)

    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    pieces = staged(named.mapInArrow(cut, f"{columns}, draw double"), "pieces")
    partial = pieces.filter(F.col("length") < capacity)
    groups = max(1, -(-partial.count() // group_pieces))
    packed = f"{columns}, sequence_id long, offset long"

    def pack(part: pa.Table) -> pa.Table:
        group = part.column("group")[0].as_py()
        sequence, offset = best_fit_decreasing(part.column("length").to_numpy(), capacity)
        return (part.drop_columns(["draw", "group"])
                .append_column("sequence_id", pa.array(sequence * groups + group))
                .append_column("offset", pa.array(offset)))

    filled = (partial.withColumn("group", F.floor(F.col("draw") * groups))
              .groupBy("group").applyInArrow(pack, packed))
    # A full window is a sequence of its own; negative ids keep it apart from packed ones.
    full = pieces.filter(F.col("length") == capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    out = filled.union(full).withColumnRenamed("doc_id", id_column)
    return out if with_ids else out.drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), "byte_bpe_50k.json")
