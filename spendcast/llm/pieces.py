"""Subword encoding and decoding that keeps each piece's place in the source bytes.

The model file's normalizer is a compiled character map: a double-array trie from
source prefixes to replacements. Text is normalised by the longest prefix found at
each point, recording for every normalised byte the source byte it came from; every
piece the tokenizer returns is then projected to its original byte span.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import documents_of, map_documents, read_table
from spendcast.session import ship_package

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"


def model_bytes(folder: str | None = None, name: str = MODEL_NAME) -> bytes:
    """The tokenizer model file, from ``folder`` or the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a protocol buffer message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        kind = key & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size = {1: 8, 5: 4}.get(kind)
            if size is None:
                size, at = _varint(data, at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """The normalizer of a model: replacement rules plus how it treats spaces."""

    def __init__(self, compiled: bytes = b"", dummy_prefix: bool = True, trim_spaces: bool = True):
        self.rules = self._unpack(compiled) if compiled else {}
        self.dummy_prefix = dummy_prefix
        self.trim_spaces = trim_spaces
        self.longest = max(map(len, self.rules), default=0)

    @classmethod
    def of_model(cls, model: bytes) -> "CharacterMap":
        spec = dict(_fields(next((v for k, v in _fields(model) if k == 3), b"")))
        return cls(spec.get(2, b""), bool(spec.get(3, 1)), bool(spec.get(4, 1)))

    @staticmethod
    def _unpack(compiled: bytes) -> dict[bytes, bytes]:
        """Every prefix of the double-array trie with its replacement."""
        size = struct.unpack_from("<I", compiled)[0]
        units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        texts = compiled[4 + size:]

        def base(unit: int) -> int:
            return (unit >> 10) << ((unit & (1 << 9)) >> 6)

        rules, todo = {}, [(b"", base(units[0]))]
        while todo:
            prefix, start = todo.pop()
            for byte in range(1, 256):
                node = start ^ byte
                if node >= len(units) or units[node] & 0x800000FF != byte:
                    continue
                below = node ^ base(units[node])
                if units[node] >> 8 & 1:
                    at = units[below] & 0x7FFFFFFF
                    rules[prefix + bytes([byte])] = texts[at:texts.index(b"\0", at)]
                todo.append((prefix + bytes([byte]), below))
        return rules

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them (and the end) its source byte offset."""
        source = text.encode()
        if not source:
            return b"", np.zeros(1, np.int64)
        plain, origin = self._replaced(source) if self.rules else (
            np.frombuffer(source, np.uint8), np.arange(len(source) + 1))
        if self.trim_spaces:
            space = plain == 32
            keep = ~space | ~np.concatenate(([True], space[:-1]))
            if keep.any() and plain[np.flatnonzero(keep)[-1]] == 32:
                keep[np.flatnonzero(keep)[-1]] = False
            plain, origin = plain[keep], np.append(origin[:-1][keep], origin[-1])
        if self.dummy_prefix and len(plain):
            plain, origin = np.concatenate(([32], plain)), np.concatenate((origin[:1], origin))
        origin = np.append(np.repeat(origin[:-1], np.where(plain == 32, 3, 1)), origin[-1])
        return plain.astype(np.uint8).tobytes().replace(b" ", SPACE.encode()), origin

    def _replaced(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            for size in range(min(self.longest, len(source) - at), 0, -1):
                if (new := self.rules.get(source[at:at + size])) is not None:
                    break
            else:
                lead = source[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = source[at:at + size]
            origin += [at + i for i in range(size)] if new == source[at:at + size] else [at] * len(new)
            out += new
            at += size
        return np.frombuffer(bytes(out), np.uint8), np.array([*origin, len(source)], np.int64)


class PieceEncoder:
    """Encodes whole texts with the library and finds each piece's place in the source bytes.

    It remembers nothing of the texts: words seen once would fill the memory of every worker,
    and the library takes no longer for a whole text than looking up its words does.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap.of_model(model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.sizes = np.array([1 if self.processor.is_byte(i) else
                               0 if self.processor.is_control(i) else len(p.encode())
                               for i, p in enumerate(pieces)], np.int64)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, without begin or end."""
        return self.processor.encode(text)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each piece in the bytes of ``text``.

        Pieces of the map's replacement for one source character share its span. The model
        must spell unknown characters in bytes, so that pieces cover the whole text.
        """
        normal, origin = self.map.normalise(text)
        ends = np.cumsum(self.sizes[ids]) if ids else np.zeros(0, np.int64)
        if len(ends) and ends[-1] != len(normal):
            raise ValueError("pieces do not cover the normalised text")
        begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return origin[begins], origin[ends]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text: ``doc_id, ids, begins, ends``.

    ``ids`` closes with the model's end id, whose span is empty. Spans are byte offsets
    into the UTF-8 text. A null text counts as empty; repeated rows give repeated
    results; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        end = encoder.processor.eos_id()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                rows = []
                for text in part["text"]:
                    ids = encoder.encode(text)
                    begins, ends = encoder.spans(text, ids)
                    size = ends[-1] if len(ends) else 0
                    rows.append((np.array([*ids, end], np.int32), np.append(begins, size), np.append(ends, size)))
                ids, begins, ends = zip(*rows)
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "begins": begins, "ends": ends})

    return map_documents(
        documents_of(docs), encode, "ids array<int>, begins array<long>, ends array<long>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text the library gives for ``ids``, to an encoded table."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield pd.Series([processor.decode(row.tolist()) for row in ids], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; report the number and digests of ids and texts."""
    model = model_bytes()
    decoded = decode_documents(encode_documents(read_table(spark, root, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
