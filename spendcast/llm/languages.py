"""Language identification by piece probabilities, summed over every way to cut a word.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all its segmentations into pieces, which a
forward pass over the word's characters computes for all languages, and for all new words
of a batch, at once. Words are runs of letters; anything else says nothing about language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.pieces import SPACE, model_bytes
from spendcast.llm.tables import map_documents, read_table, stored
from spendcast.session import ship_package

#: At most this many texts of each language are learned from, chosen by a hash of their id.
FIT_TEXTS = 3_000
#: How many pieces of all languages together are added to each language's own counts.
BACKGROUND_PIECES = 1_000
UNKNOWN = "und"
#: Numbers kept for words seen before, one for each word and language.
CACHE_NUMBERS = 4_000_000
WORDS_AT_ONCE = 10_000
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters in ``text``."""
    return _WORD.findall(text.lower())


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


class PieceLattice:
    """All ways to cut words into the pieces of a vocabulary.

    Characters that are no piece count as one piece more, numbered ``size``.
    """

    def __init__(self, model: bytes):
        processor = _processor(model)
        self.size = processor.get_piece_size()
        numbers: dict[int, int] = {}
        for number in range(self.size):
            if processor.is_control(number) or processor.is_byte(number) or processor.is_unknown(number):
                continue
            prefix = np.uint64(0)
            for code in self._codes(processor.id_to_piece(number)):
                with np.errstate(over="ignore"):
                    prefix = (prefix ^ code) * _HASH_FACTOR
                numbers.setdefault(int(prefix), -1)
            numbers[int(prefix)] = number
        self.prefixes = np.array(sorted(numbers), np.uint64)
        self.numbers = np.array([numbers[p] for p in sorted(numbers)], np.int64)

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)

    def edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each piece begins and ends, and its number; ``ends`` gives each character's word end."""
        start, size, found = np.arange(len(codes)), 0, []
        prefix = np.zeros(len(codes), np.uint64)
        while len(start):
            prefix = (prefix ^ codes[start + size]) * _HASH_FACTOR
            at = np.minimum(np.searchsorted(self.prefixes, prefix), len(self.prefixes) - 1)
            known, number = self.prefixes[at] == prefix, self.numbers[at]
            size += 1
            whole = known & (number >= 0)
            found.append((start[whole], start[whole] + size, number[whole]))
            if size == 1:
                other = start[~whole]
                found.append((other, other + 1, np.full(len(other), self.size)))
            alive = known & (start + size < ends[start])
            start, prefix = start[alive], prefix[alive]
        return tuple(map(np.concatenate, zip(*found)))

    def log_probabilities(self, words: list[str], pieces: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language; ``pieces`` holds the logs of pieces by language."""
        texts = [SPACE + word for word in words]
        codes, sizes = self._codes("".join(texts)), np.array(list(map(len, texts)))
        ends = np.cumsum(sizes)
        begins = np.repeat(ends - sizes, sizes)
        start, end, number = self.edges(codes, np.repeat(ends, sizes))
        # A word's nodes are its characters; node k holds the sum of the ways to cover it up to character k.
        order = np.lexsort((end, end - begins[start]))
        start, end, number = start[order], end[order], number[order]
        step = end - begins[start]
        total = np.zeros((len(codes), pieces.shape[1]))
        bounds = np.append(np.flatnonzero(np.diff(step, prepend=0)), len(step))
        for low, high in zip(bounds, bounds[1:]):
            came, to = start[low:high], end[low:high]
            before = np.where((came == begins[came])[:, None], 0.0, total[came - 1])
            value = before + pieces[number[low:high]]
            first = np.flatnonzero(np.diff(to, prepend=-1))
            most = np.maximum.reduceat(value, first)
            value = np.exp(value - np.repeat(most, np.diff(first, append=len(to)), axis=0))
            total[to[first] - 1] = most + np.log(np.add.reduceat(value, first))
        return total[ends - 1]


class WordScores:
    """Log probabilities of words by language, remembered between batches."""

    def __init__(self, model: bytes, pieces: np.ndarray):
        self.lattice, self.pieces = PieceLattice(model), pieces
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, self.pieces.shape[1]))

    def of_texts(self, texts: list[list[str]]) -> np.ndarray:
        """The sum over the words of each text; texts must have words."""
        if self.scores.size > CACHE_NUMBERS:
            self.forget()
        new = list({word for words in texts for word in words if word not in self.places})
        self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate((self.scores, *(
            self.lattice.log_probabilities(new[at:at + WORDS_AT_ONCE], self.pieces)
            for at in range(0, len(new), WORDS_AT_ONCE))))
        places = self.places
        return np.array([self.scores[[places[word] for word in words]].sum(axis=0) for words in texts])


@lru_cache(maxsize=1)
def _word_scores(model: bytes, pieces: bytes, n_languages: int) -> WordScores:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordScores(model, np.frombuffer(pieces).reshape(-1, n_languages))


class LanguageModel:
    """Piece probabilities of the languages it has seen."""

    def __init__(self, model: bytes, languages: list[str], pieces: np.ndarray):
        self.model, self.languages, self.pieces = model, languages, pieces

    @classmethod
    def fit(cls, docs: DataFrame, model: bytes, texts: int = FIT_TEXTS) -> "LanguageModel":
        """Learn from ``docs`` (``doc_id, text, lang``), of which at most ``texts`` per language are used.

        Rows without a text, language or id teach nothing. Without any row left, the model
        knows no language and calls every text unknown.
        """
        ship_package(docs.sparkSession)
        known = docs.where("doc_id is not null and lang is not null and text is not null")
        order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = stored(known.select("doc_id", "lang").distinct().withColumn("place", F.row_number().over(order))
                        .where(F.col("place") <= texts).drop("place"), "language-sample")

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            processor = _processor(model)
            for batch in batches:
                for language, part in batch.groupby("lang"):
                    said, pieces = Counter(w for text in part["text"] for w in words_of(text)), Counter()
                    for word, n in said.items():
                        for piece in processor.encode(word):
                            pieces[piece] += n
                    yield pd.DataFrame({"lang": language, "piece": list(pieces), "n": list(pieces.values())})

        rows = known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text").mapInPandas(
            count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
        languages = sorted({row["lang"] for row in rows})
        counts = np.zeros((_processor(model).get_piece_size() + 1, len(languages)))
        for row in rows:
            counts[row["piece"], languages.index(row["lang"])] = row["n"]
        shared = counts.sum(axis=1, keepdims=True) + 1
        counts += BACKGROUND_PIECES * shared / shared.sum()
        return cls(model, languages, np.log(counts / counts.sum(axis=0)))

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id, lang_pred, score`` for every whole text.

        ``score`` is the probability of the language among those learned, all equally likely
        beforehand. A text without letters (or null) is ``und`` with score 0. On ties the
        first language by name wins. Repeated rows give repeated results; other columns are ignored.
        """
        ship_package(docs.sparkSession)
        model, languages, pieces = self.model, np.array([*self.languages, UNKNOWN], object), self.pieces.tobytes()

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            scores = _word_scores(model, pieces, len(languages) - 1) if len(languages) > 1 else None
            for batch in batches:
                for start in range(0, len(batch), 512):
                    part = batch.iloc[start:start + 512]
                    texts = [words_of(text) if text else [] for text in part["text"]]
                    has = np.array([bool(words) and scores is not None for words in texts])
                    best, share = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
                    if has.any():
                        logs = scores.of_texts([words for words, known in zip(texts, has) if known])
                        best[has] = logs.argmax(axis=1)
                        share[has] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                    yield pd.DataFrame({"doc_id": part["doc_id"].array, "lang_pred": languages[best], "score": share})

        return map_documents(docs.select("doc_id", "text"), predict, "lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: a quarter of all, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents")
    model = LanguageModel.fit(docs.where(~held_out(F.col("doc_id"))), model_bytes())
    return model.predict(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
