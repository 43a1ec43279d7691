"""Alignment of two tokenizers' tokens over the same text, and how often tokens meet in a corpus.

Both tokenizers encode a whole text. The byte offsets where tokens of both sides end together
cut it into groups; array operations find them for all tokens of a text at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.pieces import SPACE, PieceEncoder, model_bytes
from spendcast.llm.tables import map_documents, read_table, stored
from spendcast.session import ship_package

BYTE_MODEL_NAME = "byte_bpe_50k.json"
#: How byte-level tokenizers cut a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Groups with more links than this are counted by distinct ids first.
EXPANDED_LINKS = 4096
#: Pair counts sent to the tasks at once: 24 bytes each.
SLICE_PAIRS = 2_000_000
_B_IDS = 1 << 32


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: themselves if printable, else from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def linked_pairs(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs that share a group, and how often; the sizes give each group's tokens."""
    links, a_from, b_from = a_sizes * b_sizes, np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    usual = np.where(links <= EXPANDED_LINKS, links, 0)
    group = np.repeat(np.arange(len(links)), usual)
    place = np.arange(len(group)) - (np.cumsum(usual) - usual)[group]
    left, right = np.divmod(place, b_sizes[group])
    pairs, times = np.unique(a[a_from[group] + left] * _B_IDS + b[b_from[group] + right], return_counts=True)
    large = np.flatnonzero(links > EXPANDED_LINKS)
    if not len(large):
        return pairs, times
    pairs, times = [pairs], [times]
    for g in large:
        i, n = np.unique(a[a_from[g]:a_from[g] + a_sizes[g]], return_counts=True)
        j, m = np.unique(b[b_from[g]:b_from[g] + b_sizes[g]], return_counts=True)
        pairs.append(np.add.outer(i * _B_IDS, j).ravel())
        times.append(np.multiply.outer(n, m).ravel())
    pairs, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, at, np.concatenate(times))
    return pairs, total


def byte_encoding(byte_model: str):
    """The byte-level tokenizer as an encoding that splits and merges alike, only faster, and its entries' bytes.

    Ids follow the order of merges in such files, which is checked, as are the settings that
    could change a text.
    """
    import tiktoken

    spec = json.loads(byte_model)
    model, split, alphabet = spec["model"], spec["pre_tokenizer"], byte_alphabet()
    special = {token["id"] for token in spec["added_tokens"]}
    entries = {number: bytes(alphabet[c] for c in entry) for entry, number in model["vocab"].items() if number not in special}
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    if (split["type"], split["add_prefix_space"], split["use_regex"], spec["normalizer"]) != ("ByteLevel", False, True, None) \
            or [model["vocab"][entry] for entry in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("not a plain byte-level tokenizer")
    ranks = {entry: number for number, entry in entries.items()}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}), entries


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a piece model (B) and aligns the tokens."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.a, entries = byte_encoding(byte_model)
        self.a_bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.b = PieceEncoder(piece_model)
        processor = self.b.processor
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        self.n_ids = max(len(self.a_bytes), len(self.b_bytes))
        #: Every id in writing: inside a group's side, at the end of its A side, at the end of the group.
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.n_ids)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids of a text; none where either side does not spell it."""
        whole, a, b = f" {text}".encode(), self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        same = text and whole == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
        return (np.array(a), np.array(b)) if same else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The groups of two runs of tokens over the same bytes: in writing, and how many tokens of each side they have."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ended = np.zeros((2, a_ends[-1] + 1), bool)
        ended[0, a_ends], ended[1, b_ends] = True, True
        a_last, b_last = ended[1, a_ends], ended[0, b_ends]
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_counts, b_counts = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        # A group's A tokens follow the B tokens of all groups before it, its B tokens its own A tokens.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_stops - b_counts, a_counts)] = a + self.n_ids * a_last
        order[np.arange(len(b)) + np.repeat(a_stops, b_counts)] = b + 2 * self.n_ids * b_last
        return b"".join(map(self.written.__getitem__, order.tolist()))[:-1], a_counts, b_counts


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: bytes) -> Aligner:
    """One per Python worker: reading both models takes longer than many texts."""
    return Aligner(byte_model, piece_model)


def aligned_documents(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of every whole text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256``, the distinct linked id
    pairs (``pairs``, A's id times 2^32 plus B's) and how often each is linked (``times``).
    Null and empty texts, and texts that a tokenizer changes, have no tokens. Repeated rows
    give repeated results; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_model, piece_model)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part, rows = batch.iloc[start:start + 64], []
                for text in part["text"]:
                    a, b = aligner.encode(text or "")
                    if not len(a):
                        rows.append((0, 0, 0, 0, "", a, b))
                        continue
                    written, a_counts, b_counts = aligner.groups(a, b)
                    rows.append((len(a), len(b), len(a_counts), int(a_counts @ b_counts), hashlib.sha256(written).hexdigest(),
                                 *linked_pairs(a, b, a_counts, b_counts)))
                out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                out.insert(0, "doc_id", part["doc_id"].array)
                yield out

    return map_documents(docs.select("doc_id", "text"), compute, "n_a long, n_b long, n_groups long, n_links long, "
                         "groups_sha256 string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair linked, and whether it is its A id's most frequent: ``pair, n, best``."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    return counts.withColumn("a", a).join(most, "a").select("a", "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame, counts: DataFrame, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """Add ``n_best``, links whose pair is its A id's most frequent, and ``count_sum``, the counts of all links.

    The counts go to the tasks in slices of about ``slice_pairs`` pairs, one after the other.
    """
    n_slices = counts.count() // slice_pairs + 1
    keyed = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-rows") if n_slices > 1 else aligned
    sums = []
    for number in range(n_slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(n_slices)) == number).select("pair", "n", "best").toPandas()
        part = part.sort_values("pair")
        sent = aligned.sparkSession.sparkContext.broadcast(
            (part["pair"].to_numpy(np.int64), part["n"].to_numpy(np.int64), part["best"].to_numpy(bool)))

        def add(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            pairs, n, best = sent.value
            for batch in batches:
                rows = []
                for found, times in zip(batch.pop("pairs"), batch.pop("times")):
                    at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
                    here = np.flatnonzero(pairs[at] == found) if len(pairs) else np.zeros(0, np.int64)
                    at, times = at[here], np.asarray(times)[here]
                    rows.append((int(times[best[at]].sum()), int((times * n[at]).sum())))
                yield batch.assign(n_best=[r[0] for r in rows], count_sum=[r[1] for r in rows])

        if n_slices == 1:
            others = [f for f in aligned.schema if f.name not in ("doc_id", "pairs", "times")]
            columns = [f"{f.name} {f.dataType.simpleString()}" for f in others]
            return map_documents(aligned.select("doc_id", *(f.name for f in others), "pairs", "times"), add,
                                 ", ".join([*columns, "n_best long", "count_sum long"]))
        sums.append(keyed.select("row", "pairs", "times").mapInPandas(add, "row long, n_best long, count_sum long"))
    total = sums[0]
    for more in sums[1:]:
        total = total.union(more)
    total = total.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return keyed.drop("pairs", "times").join(total, "row").drop("row")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the byte-level and the piece tokenizer over every document."""
    byte_model = model_bytes(name=BYTE_MODEL_NAME).decode()
    aligned = stored(aligned_documents(read_table(spark, root, "documents"), byte_model, model_bytes()), "aligned-documents")
    counts = stored(pair_counts(aligned), "pair-counts")
    return with_pair_counts(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
