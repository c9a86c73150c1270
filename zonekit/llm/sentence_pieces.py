"""SentencePiece encoding that keeps each piece's place in the original text.

Normalisation walks the text with the model's compiled character map: at each
position the longest rule that matches replaces its characters, everything
else is copied.  Every normalised byte remembers the original byte it came
from, so the pieces, whose lengths add up to the normalised text, project back
to exact byte spans of the original.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from zonekit.llm.common import python_ready, table, tokenizer_file

SPACE = "▁".encode()


class CharacterMap:
    """The compiled map of a model: a double-array trie over replacement strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]
        root = self._child_base(self.units[0]) if size else 0
        firsts = bytes(b for b in range(1, 256) if size and self.units[root ^ b] & 0x800000FF == b)
        # Only bytes that begin some rule need a look into the trie.
        self.candidates = re.compile(b"[" + re.escape(firsts) + b"]") if firsts else None

    @staticmethod
    def _child_base(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """``(length, replacement)`` of the longest rule matching at ``at``."""
        units, found = self.units, None
        node = self._child_base(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._child_base(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.texts[start:self.texts.index(b"\0", start)]

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped bytes, and for each the original byte its character starts at."""
        parts, origins, copied, at = [], [], 0, 0

        def copy(to: int) -> None:
            if to > copied:
                parts.append(data[copied:to])
                origins.append(np.arange(copied, to, dtype=np.int32))

        while self.candidates and (hit := self.candidates.search(data, at)):
            at = hit.start()
            rule = self.longest(data, at)
            if rule is None:
                at += 1
                while at < len(data) and data[at] & 0xC0 == 0x80:
                    at += 1
                continue
            copy(at)
            parts.append(rule[1])
            origins.append(np.full(len(rule[1]), at, np.int32))
            at = copied = at + rule[0]
        copy(len(data))
        if not parts:
            return b"", np.zeros(0, np.int32)
        return b"".join(parts), np.concatenate(origins)


class PieceEncoder:
    """Encodes texts with a SentencePiece model and locates every piece in the original."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.CONTROL else
                                 -1 if p.type == kinds.UNKNOWN else len(p.piece.encode()) for p in proto.pieces])

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes and ``origins``: where each comes from, plus the end of the text."""
        data = text.encode("utf-8")
        mapped, origins = self.map.apply(data)
        octets, rules = np.frombuffer(mapped, np.uint8), self.rules
        space, end = octets == 32, len(data)
        if rules.remove_extra_whitespaces and len(octets):
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            if keep.any():
                last = np.flatnonzero(keep)[-1]
                if space[last]:
                    keep[last] = False
                    end = int(origins[last])
            octets, origins, space = octets[keep], origins[keep], space[keep]
        if not len(octets):
            return b"", np.array([end], np.int32)
        if rules.add_dummy_prefix:
            where, origin = (len(octets), end) if self.suffix else (0, origins[0])
            octets, space = np.insert(octets, where, 32), np.insert(space, where, True)
            origins = np.insert(origins, where, origin)
        if rules.escape_whitespaces:
            origins = np.repeat(origins, np.where(space, len(SPACE), 1))
            octets = octets.tobytes().replace(b" ", SPACE)
        return bytes(octets), np.append(origins, np.int32(end))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end ids, and their ``len + 1`` boundaries in the original bytes."""
        ids = np.array(self.model.encode(text, add_bos=True, add_eos=True), np.int64)
        normal, origins = self.normalise(text)
        lengths = self.lengths[ids]
        if (lengths < 0).any():
            pieces = self.model.encode(text, out_type=str, add_bos=True, add_eos=True)
            lengths = np.where(lengths < 0, [len(p.encode()) for p in pieces], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        if ends[-1] != len(normal):
            raise ValueError("pieces do not add up to the normalised text")
        return ids, origins[ends]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PieceEncoder:
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<id>, n_tokens, ids, offsets, decoded)`` per document; null text counts as empty.

    ``ids`` (with begin and end ids) and ``offsets`` are little-endian unsigned
    32-bit integers: piece ``i`` covers original bytes ``offsets[i]`` to
    ``offsets[i + 1]``.  ``decoded`` is the text the ids decode to.  ``model``
    is the path of a SentencePiece model on the driver.
    """
    spark = docs.sparkSession
    python_ready(spark)
    name = tokenizer_file(spark, model)
    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), 256):  # small outputs, whatever the texts' length
                part = batch.slice(at, 256)
                rows = [encoder.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(i) for i, _ in rows], pa.int64()),
                    pa.array([i.astype("<u4").tobytes() for i, _ in rows], pa.binary()),
                    pa.array([o.astype("<u4").tobytes() for _, o in rows], pa.binary()),
                    pa.array([encoder.model.decode(i.tolist()) for i, _ in rows], pa.string())],
                    ["doc_id", "n_tokens", "ids", "offsets", "decoded"])

    kind = dict(named.dtypes)["doc_id"]
    encoded = named.mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids binary, offsets binary, decoded string")
    return encoded.withColumnRenamed("doc_id", id_column)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and decoded text."""
    found = encode_pieces(table(spark, folder, "documents"), "piece_bpe_32k.model")
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
                        F.sha2("offsets", 256).alias("offsets_sha256"))
