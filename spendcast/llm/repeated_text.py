"""Removal of text that earlier documents already hold, judged byte by byte.

A byte goes if a string of ``MATCH_BYTES`` bytes that covers it also starts in a document
with a smaller id. All such strings are compared exactly, without comparing every
document with every other: each string belongs to the shard that the least hash among its
own 14-byte parts names, so equal strings always meet. There suffix arrays of all text that
may be shared put equal strings side by side, common prefixes tell which are equal, and
binary search joins the arrays, so every string learns the smallest document it starts in.

Neighbouring strings of one shard travel as a piece. Of equal pieces in the texts a task
cuts at once, only the smallest document's is sent on: the others are covered whole, and
nothing else can be covered by them alone. So a passage in millions of documents reaches
its shard once per cut, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.near_duplicates import mixed
from spendcast.llm.suffixes import eight_bytes, least_owners
from spendcast.llm.tables import documents_of, map_documents, read_table, stored
from spendcast.session import ship_package

MATCH_BYTES = 50
PART_BYTES = 14
#: Text a shard is planned for, and text a task cuts at once.
SHARD_BYTES = 2_000_000
CHUNK_BYTES = 3_000_000
#: Text that one suffix array is built for.
BLOCK_BYTES = 4_000_000
#: Pieces whose parts are hashed at once, which bounds a task's memory.
PIECES_AT_ONCE = 10_000
#: Strings starting in a piece at most, so that its first and last string hold all its bytes.
PIECE_STRINGS = MATCH_BYTES + 1
#: Where eight bytes are read to see a whole string.
DEPTHS = [*range(0, MATCH_BYTES - 8, 8), MATCH_BYTES - 8]


def cut(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut texts where the least part of the strings changes.

    Returns the joined bytes and, per piece, its text's number, its place in the joined
    bytes, the number of strings starting in it and its hash.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = np.frombuffer(b"".join(texts) + bytes(MATCH_BYTES + 8), np.uint8)
    least = part_hashes(joined)
    width, wanted = 1, MATCH_BYTES - PART_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    number = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(np.arange(len(number)) + MATCH_BYTES <= np.cumsum(sizes)[number])
    if not len(starts):
        return joined, starts, starts, starts, starts.astype(np.uint64)
    keys, number = least[starts], number[starts]
    first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (number[1:] != number[:-1]))))
    counts = np.diff(np.append(first, len(starts)))
    if counts.max() > PIECE_STRINGS:
        parts = -(-counts // PIECE_STRINGS)
        done = PIECE_STRINGS * ranges(np.zeros(len(parts), np.int64), parts)
        first, counts = np.repeat(first, parts) + done, np.minimum(np.repeat(counts, parts) - done, PIECE_STRINGS)
    return joined, number[first], starts[first], counts, keys[first]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def known_pieces(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, keys: np.ndarray,
                 owners: np.ndarray) -> np.ndarray:
    """Whether each piece equals, byte by byte, a piece with a smaller owner."""
    words = eight_bytes(text)
    lasts = starts + counts - 1
    digest = keys.astype(np.uint64) + counts.astype(np.uint64)
    for at in (starts, lasts):
        for depth in DEPTHS:
            digest = (digest ^ (digest >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[at + depth].astype(np.uint64)
    order = np.lexsort((owners, digest))
    first = np.flatnonzero(np.concatenate(([True], digest[order][1:] != digest[order][:-1])))[:len(order)]
    leader = np.empty(len(order), np.int64)
    leader[order] = np.repeat(order[first], np.diff(np.append(first, len(order)))[:len(first)])
    known = (owners[leader] < owners) & (counts[leader] == counts)
    found = np.flatnonzero(known)
    for at in (starts, lasts):
        for depth in DEPTHS:
            found = found[words[at[found] + depth] == words[at[leader[found]] + depth]]
    known[:] = False
    known[found] = True
    return known


def shared_keys(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The places, in order, of all pieces whose key several owners have."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.lexsort((owners, keys))
    first = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    ends = np.append(first[1:], len(order))
    return np.sort(order[np.repeat(owners[order][first] < owners[order][ends - 1], ends - first)])


def part_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the part that starts at each position; ``text`` ends in padding."""
    words = eight_bytes(text).astype(np.uint64)
    rest = PART_BYTES - 8
    return mixed(words[:-rest] * np.uint64(0x9E3779B97F4A7C15) + words[rest:])


def promising(text: np.ndarray, places: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The pieces, in order, that may hold a string of another owner; the others surely don't.

    All strings of a piece hold its least part. Equal strings reach at least half of their
    other bytes to the left of that part or to the right, so one of the two stretches around
    it must be equal as well.
    """
    side = (MATCH_BYTES - PART_BYTES) // 2
    pieces, stretches = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.uint64)]
    for a in range(0, len(places), PIECES_AT_ONCE):
        begins, sizes = places[a:a + PIECES_AT_ONCE], counts[a:a + PIECES_AT_ONCE] + MATCH_BYTES - PART_BYTES
        low = max(int(begins.min()) - side, 0)
        near = text[low:int((begins + sizes).max()) + MATCH_BYTES]
        begins, parts, words = begins - low, part_hashes(near), eight_bytes(near)
        key = parts[begins[:, None] + np.arange(MATCH_BYTES - PART_BYTES + 1)].min(axis=1)
        within = ranges(begins, sizes)
        held = np.flatnonzero(parts[within] == np.repeat(key, sizes))
        at, both = within[held], np.zeros((2, len(held)), np.uint64)
        for stretch, begin in zip(both, (np.maximum(at - side, 0), at)):
            for depth in range(0, side + PART_BYTES, 8):
                stretch[:] = mixed(stretch + words[begin + depth].astype(np.uint64))
        pieces.append(a + np.repeat(np.arange(len(begins)), sizes)[held])
        stretches.append(both)
    piece, found = np.concatenate(pieces), np.zeros(len(places), bool)
    for stretch in np.concatenate(stretches, axis=1):
        found[piece[shared_keys(stretch, owners[piece])]] = True
    return np.flatnonzero(found)


def repeated_strings(text: np.ndarray, places: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each string of the pieces, one piece after another, also belongs to a smaller owner.

    The pieces are sorted in blocks of ``BLOCK_BYTES``, each with its own suffix array.
    """
    sizes = counts + MATCH_BYTES - 1
    block = np.cumsum(sizes) // BLOCK_BYTES
    cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(places)]
    blocks = []
    for a, b in zip(cuts, cuts[1:]):
        starts = np.cumsum(sizes[a:b]) - sizes[a:b]
        blocks.append((text[ranges(places[a:b], sizes[a:b])], ranges(starts, counts[a:b]), np.repeat(owners[a:b], counts[a:b])))
    least = least_owners(blocks, MATCH_BYTES)
    return np.concatenate([np.zeros(0, bool), *(found < block[2] for found, block in zip(least, blocks))])


def split_known(ids: np.ndarray, text_keys: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts and settle the pieces that smaller documents among them hold.

    Returns the covered ranges as rows ``ids, text_keys, begins, ends``; the joined bytes;
    the starts there of all other pieces; and those pieces as rows ``ids, text_keys,
    begins, counts`` and hashes (as signed numbers).
    """
    joined, number, starts, counts, keys = cut(texts)
    offsets = np.cumsum([0, *map(len, texts)])[:-1]
    rows = np.stack((ids[number], text_keys[number], starts - offsets[number], counts, keys.view(np.int64)))
    known = known_pieces(joined, starts, counts, keys, rows[0])
    number, at, size = number[known], starts[known], counts[known]
    new = np.concatenate(([True], (number[1:] != number[:-1]) | (at[1:] != at[:-1] + size[:-1])))[:len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    done = rows[:4, known]
    covered = np.stack((*done[:3, first], done[2, last] + done[3, last] + MATCH_BYTES - 1))
    return covered, joined, starts[~known], rows[:, ~known]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, begin, end``: byte ranges covered by strings of smaller documents.

    Ranges may touch or overlap. ``docs`` has ``doc_id, text, text_key``.
    """
    import zstandard

    total = docs.select(F.sum(F.octet_length("text"))).head()[0] or 0
    shards = max(1, -(-int(total) // SHARD_BYTES))

    def pieces(ids: list[int], text_keys: list[int], texts: list[bytes]) -> pd.DataFrame:
        pack = zstandard.ZstdCompressor(level=3).compress
        covered, joined, starts, head = split_known(np.array(ids, np.int64), np.array(text_keys, np.int64), texts)
        shard = (head[4].view(np.uint64) >> np.uint64(32)).astype(np.int64) % shards
        order = np.argsort(shard, kind="stable")
        shard, starts, head = shard[order], starts[order], head[:, order]
        head, counts = head[:4], head[3]
        first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))[:len(shard)]
        rows = [(shard[a], pack(np.diff(head[:, a:b], prepend=0).tobytes()),
                 pack(joined[ranges(starts[a:b], counts[a:b] + MATCH_BYTES - 1)].tobytes()))
                for a, b in zip(first, [*first[1:], len(shard)])]
        if covered.size:
            # Covered ranges have no body; any shard can pass them on.
            rows.append((int(mixed(np.array(ids[:1], np.int64).view(np.uint64))[0] % np.uint64(shards)),
                         pack(np.diff(covered, prepend=0).tobytes()), None))
        return pd.DataFrame(rows, columns=["shard", "head", "body"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                for values, value in zip(held, (doc_id, key, text.encode())):
                    values.append(value)
                size += len(held[2][-1])
                if size >= CHUNK_BYTES:
                    yield pieces(*held)
                    held, size = ([], [], []), 0
        if held[0]:
            yield pieces(*held)

    def match(group: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress

        def numbers(packed: pd.Series) -> np.ndarray:
            return np.concatenate([np.zeros((4, 0), np.int64), *(
                np.cumsum(np.frombuffer(unpack(h), np.int64).reshape(4, -1), axis=1) for h in packed)], axis=1)

        settled = group["body"].isna()
        covered_whole = [numbers(group["head"][settled])]
        pieces = numbers(group["head"][~settled])
        text = np.frombuffer(b"".join(map(unpack, group["body"][~settled])) + bytes(MATCH_BYTES + 8), np.uint8)
        places = np.cumsum(pieces[3] + MATCH_BYTES - 1) - pieces[3] - MATCH_BYTES + 1
        kept = promising(text, places, pieces[3], pieces[0])
        pieces, places = pieces[:, kept], places[kept]
        known = known_pieces(text, places, pieces[3], np.zeros(len(places), np.int64), pieces[0])
        covered_whole.append(np.stack((*pieces[:3, known], pieces[2, known] + pieces[3, known] + MATCH_BYTES - 1)))
        pieces, places = pieces[:, ~known], places[~known]
        kept = promising(text, places, pieces[3], pieces[0])
        (ids, text_keys, begins, counts), places = pieces[:, kept], places[kept]
        covered = repeated_strings(text, places, counts, ids)
        piece, at = np.repeat(np.arange(len(ids)), counts), ranges(begins, counts)
        piece, at = piece[covered], at[covered]
        new = np.concatenate(([True], (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)))[:len(at)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        spans = np.stack((ids[piece[first]], text_keys[piece[first]], at[first], at[last] + MATCH_BYTES))
        return pd.DataFrame(np.concatenate([*covered_whole, spans], axis=1).T,
                            columns=["doc_id", "text_key", "begin", "end"])

    dealt = docs.where("doc_id is not null").select("doc_id", "text_key", "text").mapInPandas(
        deal, "shard long, head binary, body binary")
    return dealt.groupBy("shard").applyInPandas(match, "doc_id long, text_key long, begin long, end long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated text out of every document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` is what remains of the UTF-8 bytes. A null text counts as empty. Rows without
    an id keep everything and remove nothing elsewhere; rows that share an id never match
    each other. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = documents_of(docs).withColumn("text_key", F.xxhash64("text"))
    spans = stored(repeated_spans(docs), "repeated-spans").distinct()
    listed = stored(spans.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("s")).select(
        "doc_id", "text_key", F.col("s.begin").alias("begins"), F.col("s.end").alias("ends")), "document-spans")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(batch["text"], batch["begins"], batch["ends"]):
                text, kept, at, removed, runs = text.encode(), [], 0, 0, 0
                for begin, end in () if begins is None else zip(begins.tolist(), ends.tolist()):
                    if end <= at:
                        continue
                    if begin > at or not runs:
                        kept.append(text[at:begin])
                        runs += 1
                    removed += end - max(at, begin)
                    at = end
                rows.append((len(text), removed, runs, b"".join([*kept, text[at:]])))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    found = docs.join(listed, ["doc_id", "text_key"], "left").select("doc_id", "text", "begins", "ends")
    return map_documents(found, remove, "n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is new, and a digest of it."""
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
