"""Encoding texts into sentencepiece ids, with the bytes of the text that each piece covers.

A sentencepiece model first normalises a text: at every place the longest key of its
compiled character map that stands there is replaced, blanks are merged if the model
says so, and a blank is put in front.  Here this step also records, for every byte it
writes, the place in the text that the byte comes from.  The pieces of the normalised
text are then projected to byte ranges of the text itself.

The ids are those of the sentencepiece library for the same text.  A null text is
encoded like an empty one, which has no pieces.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from emporia.llm.batches import by_size, lists, table, unlist

MARK = "▁"  # stands for a blank in pieces
TYPES = sentencepiece_model_pb2.ModelProto.SentencePiece


def character_map(compiled: bytes) -> dict[str, str]:
    """The rules of a compiled character map: what each key is replaced with.

    The map is a double-array trie over UTF-8 bytes, preceded by its size and
    followed by the replacements, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    shift = (units >> 10) << ((units & 0x200) >> 6)
    labels = np.arange(1, 256)
    rules = {}
    waiting = [(int(shift[0]), b"")]
    while waiting:
        at, key = waiting.pop()
        children = at ^ labels
        inside = children < len(units)
        found = labels[inside][(units[children[inside]] & 0x800000FF) == labels[inside]]
        for label in found.tolist():
            unit = at ^ label
            below = unit ^ int(shift[unit])
            longer = key + bytes([label])
            if units[unit] >> 8 & 1:
                value = int(units[below]) & 0x7FFFFFFF
                rules[longer.decode()] = texts[value : texts.index(b"\0", value)].decode()
            waiting.append((below, longer))
    return rules


class PieceModel:
    """A sentencepiece model read from the bytes of its file."""

    def __init__(self, data: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        spec = model.normalizer_spec
        self.rules = character_map(spec.precompiled_charsmap)
        kept = {p.piece for p in model.pieces if p.type == TYPES.USER_DEFINED}
        self.longest = {}
        for key in [*self.rules, *kept]:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.kept = kept  # such symbols stay as they are, whatever the map says
        self.merge_blanks = spec.remove_extra_whitespaces
        self.blank = MARK if spec.escape_whitespaces else " "
        self.prefix = spec.add_dummy_prefix and not model.trainer_spec.treat_whitespace_as_suffix
        self.suffix = spec.add_dummy_prefix and model.trainer_spec.treat_whitespace_as_suffix
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == TYPES.BYTE else p.piece.encode() for p in model.pieces]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == TYPES.UNKNOWN)
        self.library = SentencePieceProcessor(model_proto=data)
        # The same model for texts that are normalised already.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=model.SerializeToString())

    def _mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        """``text`` after the character map, and the place in the text that each byte comes from."""
        data = np.frombuffer(text.encode(), np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)  # of characters
        if self.longest.keys().isdisjoint(text):
            return data.tobytes(), np.repeat(starts, np.diff(starts, append=len(data)))
        out, froms, at = [], [], 0
        while at < len(text):
            window = [text[at : at + n] for n in range(self.longest.get(text[at], 0), 0, -1)]
            key = next((w for w in window if w in self.kept), None)
            new = key
            if key is None:
                key = next((w for w in window if w in self.rules), text[at])
                new = self.rules.get(key, key)
            new = new.encode()
            out.append(new)
            froms += [starts[at]] * len(new)
            at += len(key)
        return b"".join(out), np.array(froms, dtype=np.int64)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the place in ``text`` of each of its UTF-8 bytes and of its end."""
        mapped, froms = self._mapped(text)
        data = np.frombuffer(mapped, np.uint8)
        end = len(text.encode())
        if self.merge_blanks and len(data):
            blank = data == 32
            keep = ~blank | np.concatenate([[False], ~blank[:-1]])  # the first blank after each word
            if keep.any() and blank[np.flatnonzero(keep)[-1]]:
                last = np.flatnonzero(keep)[-1]
                keep[last] = False
                end = int(froms[last])
            data, froms = data[keep], froms[keep]
        if not len(data):
            return "", np.zeros(1, dtype=np.int64)
        text = data.tobytes().decode()
        wide = len(self.blank.encode())
        froms = np.repeat(froms, np.where(data == 32, wide, 1)) if wide > 1 else froms
        text = self.blank * self.prefix + text.replace(" ", self.blank) + self.blank * self.suffix
        first = np.full(wide * self.prefix, froms[0])
        return text, np.concatenate([first, froms, np.full(wide * self.suffix + 1, end)])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids, and the places where the pieces begin, followed by that where the last one ends.

        Piece i covers the bytes from place i to place i + 1.  Of the pieces that
        spell one character byte by byte, the last covers all of it.
        """
        normalised = [self.normalise(t) for t in texts]
        found = self.plain.encode([t for t, _ in normalised], num_threads=1)
        out = []
        for (text, froms), ids in zip(normalised, found):
            ids = np.array(ids, dtype=np.int32)
            if (ids == self.unknown).any():  # such a piece may have any length
                ends = [p.end for p in self.plain.encode(text, return_type="proto").pieces]
            else:
                ends = np.cumsum(self.sizes[ids])
            out.append((ids, froms[np.concatenate([[0], ends]).astype(np.int64)].astype(np.int32)))
        return out


@lru_cache(maxsize=2)
def loaded(data: bytes) -> PieceModel:
    """The model, built once in every Python worker."""
    return PieceModel(data)


def model_bytes(path: str | None, name: str) -> bytes:
    """The model file at ``path``, by default ``name`` in the folder that TOKENIZER_DIR names.

    The driver reads it and sends it along with the tasks; such files have a few megabytes at most.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids`` of its ``text`` and ``places``, the byte where each piece begins and the last one ends."""
    kept = [f for f in docs.schema.fields if f.name not in ("ids", "places")]
    schema = T.StructType([*kept, *T.StructType.fromDDL("ids array<int>, places array<int>")])

    def run(batches):
        for batch in by_size(batches, "text"):
            made = loaded(model).encode([t or "" for t in batch.column("text").to_pylist()])
            new = [lists([m[i] for m in made], pa.int32()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + new, names=schema.names)

    return docs.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the library makes of its ``ids``; null ids give an empty text."""
    kept = [f for f in encoded.schema.fields if f.name != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.StringType())])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = loaded(model).library.decode([i.tolist() for i in unlist(part.column("ids"))], num_threads=1)
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def piece_report(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Per document: how many ids its text has, digests of the ids and of the text decoded from them, and the bytes covered.

    Repeated documents give repeated rows.
    """
    data = model_bytes(model, "piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, source, "documents").select("doc_id", "text"), data)
    measured = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.element_at("places", -1).cast("long").alias("n_bytes"),
    )
    decoded = decode_pieces(measured, data)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "n_bytes")
