"""Ranked lexical search without a document index: one automaton of all item terms reads the texts.

The terms of the items, each guarded by a blank on both sides, form an Aho-Corasick
automaton. It runs over every document twice: once to learn how many documents hold each
term, once to count term frequencies and score. A term leads straight to its items, so the
work for a document grows with its text and its hits, not with the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import read_table, stored
from spendcast.session import ship_package

BEST = 10
#: Items are dealt to groups of about this many bytes of text; each group has an automaton of its own.
GROUP_BYTES = 4_000_000
_SCALE, _FLAT, _STEEP = 1_000_000_000, 10, 90

#: ASCII letters (lower-cased) and digits and all bytes of other characters stay; the rest become blanks.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_terms(text: str) -> bytes:
    """The terms of ``text`` in UTF-8, divided by blanks."""
    return text.encode().translate(_PLAIN)


class TermAutomaton:
    """Counts how often each of the given terms stands in a text."""

    def __init__(self, terms: list[bytes]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        # An automaton needs a word; this one never stands in plain text.
        self.automaton.add_word("\0", -1)
        for at, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", at)
        self.automaton.make_automaton()

    def count(self, text: str) -> tuple[int, Counter]:
        """The number of terms in ``text``, and the occurrences of each known one by its number."""
        plain = plain_terms(text)
        guarded = f" {plain.decode('latin-1')} "
        return len(plain.split()), Counter(map(itemgetter(1), self.automaton.iter(guarded)))


class ItemTerms:
    """The terms of a group of items, and which items each term leads to (by their place in ``ids``)."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array(sorted({item for item, _ in items}), np.int64)
        terms: dict[bytes, set[int]] = {}
        for item, text in items:
            for term in set(plain_terms(text).split()):
                terms.setdefault(term, set()).add(int(np.searchsorted(self.ids, item)))
        self.terms = sorted(terms)
        self.items = [np.array(sorted(terms[t]), np.int64) for t in self.terms]


def _document_counts(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, held = TermAutomaton(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                size, found = automaton.count(text)
                held[list(found)] += 1
                held[-2:] += (size > 0, size)
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    total = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


class BestScores:
    """The highest scores of each item so far; the smaller document id wins ties."""

    def __init__(self, n_items: int, best: int):
        self.best, self.new = best, []
        self.rows = np.zeros((0, 3), np.int64)
        self.least = np.ones(n_items, np.int64)

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.least)
        if len(items):
            self.new.append(np.column_stack((items, np.full(len(items), doc_id, np.int64), scores[items])))

    def settle(self) -> None:
        """Keep the best rows and raise the score that each full item asks for."""
        rows = np.concatenate((self.rows, *self.new))
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        starts = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - starts
        self.rows, self.new = rows[rank < self.best], []
        last = rows[rank == self.best - 1]
        self.least[last[:, 0]] = last[:, 2]


def _scored(docs: DataFrame, group: ItemTerms, best: int) -> DataFrame:
    """Each task's best documents for every item of the group: ``item_id, doc_id, score``."""
    n_docs, n_terms, held = _document_counts(docs, group.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, top = TermAutomaton(group.terms), BestScores(len(group.ids), best)
        for batch in batches:
            for at, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"])):
                size, counts = automaton.count(text)
                if counts:
                    terms, tf = np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)
                    length = _FLAT + _STEEP * size * n_docs // n_terms
                    gained = weights[terms] * (_SCALE * tf // (1000 * tf + 8 * length))
                    items = [group.items[term] for term in counts]
                    scores = np.zeros(len(group.ids), np.int64)
                    np.add.at(scores, np.concatenate(items), np.repeat(gained, list(map(len, items))))
                    top.add(doc_id, scores)
                if at % 256 == 255:
                    top.settle()
            top.settle()
        yield pd.DataFrame({"item_id": group.ids[top.rows[:, 0]], "doc_id": top.rows[:, 1], "score": top.rows[:, 2]})

    return docs.select("doc_id", "text").mapInPandas(score, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it; its frequency counts
    less in longer documents. All scores are whole numbers, so results do not depend on the
    order of additions. Items without terms, or whose terms no document holds, have no rows.
    Null texts have no terms; rows without an id are left out. Repeated document rows count
    and rank each time; item rows that share an id form one item. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id is not null and text is not null")
    items = stored(items.where("item_id is not null and text is not null").select("item_id", "text"), "search-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = size // group_bytes + 1
    parts = []
    for number in range(n_groups):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == number)
        parts.append(_scored(docs, ItemTerms([(row["item_id"], row["text"]) for row in chosen.collect()]), best))
    found = reduce(DataFrame.union, parts)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
