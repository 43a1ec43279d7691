"""Toxicity scores from boosted trees over a few dense features of the text.

Labelled texts teach three things in turn, each from its own share of them: a lexicon
of word beginnings that mark toxic texts, the trees, and the isotonic calibration that
turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import documents_of, map_documents, read_table, stored
from spendcast.session import ship_package

#: Most labelled texts a fit uses; they are taken by a hash of their id.
FIT_ROWS = 18_000
THRESHOLD = 0.7
LEXICON_SIZE = 2_000
#: Lexicon entries are whole words or word beginnings of these lengths.
STEMS = (4, 5, 6, 7)
NEAR = 6
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur yourself du dich dir dein deine ihr euch euer sie tu te toi ton ta tes "
                          "vous votre vos tú ti tus usted ustedes vosotros vuestro".split())
#: Digits and signs written for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("lexicon_density", "lexicon_words", "lexicon_kinds", "lexicon_near_you", "second_person", "capitals",
            "exclamations", "punctuation", "disguised", "stretched", "length")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_BETWEEN = re.compile(r"[\W_]+")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")


def plain_word(token: str) -> tuple[str, bool]:
    """The word behind a token, and whether it was disguised by digits or signs."""
    word = _EDGES.sub("", token).lower()
    if word.isalpha():
        return word, False
    bare = _BETWEEN.sub("", word.translate(DISGUISES))
    mixed = any(c.isalpha() for c in word) and bare.isalpha()
    return (bare, True) if mixed else (word, False)


def word_stems(word: str) -> set[str]:
    """The lexicon keys of a word: itself, and its beginnings marked with a star."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)}


def text_features(text: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text; all zero for an empty one."""
    tokens = text.split()
    if not tokens:
        return (0.0,) * len(FEATURES)
    counts = Counter(tokens)
    hits: dict[str, float] = {}
    you: set[str] = set()
    disguised = stretched = 0
    for token, count in counts.items():
        word, hidden = plain_word(token)
        if word in SECOND_PERSON:
            you.add(token)
        weight = max((lexicon[s] for s in word_stems(word) if s in lexicon), default=0.0)
        if weight:
            hits[token] = weight
        disguised += hidden * count
        stretched += bool(_STRETCHED.search(token)) * count
    near = 0
    if hits and you:
        last_you = last_hit = -NEAR - 1
        for at, token in enumerate(tokens):
            if token in hits:
                near += at - last_you <= NEAR
                last_hit = at
            elif token in you:
                near += at - last_hit <= NEAR
                last_you = at
    n, letters = len(tokens), max(len(text), 1)
    found = sum(counts[t] for t in hits)
    return (1000 * sum(w * counts[t] for t, w in hits.items()) / n, float(found), float(len(hits)), float(near),
            1000 * sum(counts[t] for t in you) / n, sum(map(str.isupper, text)) / letters,
            1000 * text.count("!") / letters, 1000 * sum(map(text.count, ".,;:?-*#")) / letters,
            1000 * disguised / n, 1000 * stretched / n, float(np.log1p(n)))


def with_features(docs: DataFrame, lexicon: dict[str, float], also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``also`` and the features of every text."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [text_features(text, lexicon) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=list(FEATURES), dtype=float)
            for at, name in enumerate(("doc_id", *also)):
                out.insert(at, name, batch[name].array)
            yield out

    kept = docs.select(*also).schema if also else ()
    return map_documents(docs.select("doc_id", *also, "text"), compute, ", ".join(
        [*(f"{f.name} {f.dataType.simpleString()}" for f in kept), *(f"{name} double" for name in FEATURES)]))


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE, support: int = 5) -> dict[str, float]:
    """Word beginnings at least ``support`` toxic texts hold and others hardly do, with weights up to 1."""
    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {plain_word(token)[0] for token in set(text.split())}
                seen[int(toxic)].update({s for w in words for s in word_stems(w)})
            yield pd.DataFrame([(s, seen[1][s], n) for s, n in (seen[0] + seen[1]).items()],
                               columns=["stem", "toxic", "texts"])

    counts = labelled.select("text", "toxic").mapInPandas(stems, "stem string, toxic long, texts long")
    ranked = (counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
              .withColumn("share", F.col("toxic") / (F.col("texts") + 2))
              .where((F.col("toxic") >= support) & (F.col("share") > 0.6))
              .orderBy(F.desc(F.col("share") * F.log1p("toxic")), "stem").limit(size))
    return {row["stem"]: row["share"] for row in ranked.collect()}


class ToxicityModel:
    """A fitted lexicon, boosted trees and calibration."""

    def __init__(self, lexicon: dict[str, float], trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    @staticmethod
    def _vectors(featured: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> "ToxicityModel":
        """Learn from ``labels`` (``doc_id, toxic``), of which at most ``rows`` are used.

        A document labelled more than once counts as toxic if any label says so; null labels
        are left out. Without both kinds of text in every share, empty tables included, nothing
        can be learned and every text scores 0.
        """
        ship_package(docs.sparkSession)
        chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
                  .agg(F.max("toxic").cast("int").alias("toxic"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        texts = documents_of(docs).join(F.broadcast(chosen), "doc_id").withColumn(
            "share", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(4)).cast("int"))
        sample = stored(texts, "toxicity-sample")
        lexicon = learn_lexicon(sample.where("share < 2"))
        featured = stored(with_features(sample.where("share >= 2"), lexicon, ("toxic", "share")),
                          "toxicity-features")
        vectors = cls._vectors(featured)
        kinds = featured.groupBy("share").agg(F.countDistinct("toxic").alias("kinds")).collect()
        if len(kinds) < 2 or any(row["kinds"] < 2 for row in kinds):
            return cls(lexicon, None, None)
        trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=15, maxDepth=3, stepSize=0.3,
                              seed=7).fit(vectors.where("share = 2"))
        judged = trees.transform(vectors.where("share = 3")).select(
            vector_to_array("probability")[1].alias("raw"), F.col("toxic").cast("double").alias("label"))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(judged)
        return cls(lexicon, trees, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` for every whole text; other columns are ignored, null reads as empty."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(0.0).alias("score"))
        ship_package(docs.sparkSession)
        judged = self.trees.transform(self._vectors(with_features(documents_of(docs), self.lexicon)))
        raw = judged.select("doc_id", vector_to_array("probability")[1].alias("raw"))
        return self.calibration.transform(raw).select(
            "doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no fit sees: a third of all, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_tables(spark: SparkSession, root: str) -> ToxicityModel:
    """Fit on the labelled documents under ``root`` that are not held out."""
    return ToxicityModel.fit(read_table(spark, root, "documents"),
                             read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from the threshold on."""
    scored = fit_on_tables(spark, root).score(read_table(spark, root, "documents"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
