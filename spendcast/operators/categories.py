"""Categories for expenses that have none, learned from the words of those that do.

A naive Bayes model held as a table: one row per word and category it occurs with. Titles
and descriptions repeat, so both learning and suggesting work on distinct sets of words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows a word is taken to have had in each category before any was seen.
PRIOR_ROWS = 0.1


def _words(col: str, mark: str) -> Column:
    folded = F.lower(F.upper(F.coalesce(F.col(col), F.lit(""))))
    found = F.filter(F.split(folded, r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")
    return F.transform(found, lambda word: F.concat(F.lit(mark), word))


def expense_words() -> Column:
    """The distinct words of ``title`` and ``description``, each marked with where it stands; case doesn't matter."""
    return F.array_sort(F.array_distinct(F.concat(_words("title", "title "), _words("description", "description "))))


def word_weights(labelled: DataFrame) -> DataFrame:
    """What each word says for each category it occurs with, from rows of ``words`` and ``category``."""
    texts = labelled.groupBy("words", "category").agg(F.count(F.lit(1)).alias("rows"))
    sizes = texts.groupBy("category").agg(F.sum("rows").alias("category_rows"))
    seen = texts.select("category", "rows", F.explode("words").alias("word")).groupBy("word", "category").agg(
        F.sum("rows").alias("rows"))
    return seen.join(sizes, "category").select("word", "category", "category_rows",
                                               F.log1p(F.col("rows") / PRIOR_ROWS).alias("weight"))


def suggest_categories(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """The likeliest category of each distinct ``words``, among those that share a word with it.

    Sets of words that no labelled row shares a word with are left out. Ties go to the larger
    category, then to the later name.
    """
    votes = texts.select("words").distinct().select("words", F.explode("words").alias("word")).join(weights, "word")
    unseen = math.log(PRIOR_ROWS) - F.log(F.col("category_rows") + 2 * PRIOR_ROWS)
    likelihood = F.sum("weight") + F.log("category_rows") + F.size("words") * unseen
    scored = votes.groupBy("words", "category", "category_rows").agg(F.round(likelihood, 9).alias("score"))
    return scored.groupBy("words").agg(F.max_by("category", F.struct("score", "category_rows", "category")).alias("likeliest"))


def categorised(ledger: DataFrame) -> DataFrame:
    """Every row of ``ledger`` with a ``category``, and whether it was ``suggested``.

    A row whose category is NULL or empty gets the likeliest one for its title and
    description, the most frequent one if no other row shares a word with it, and NULL only
    if no row has a category.
    """
    rows = ledger.withColumn("words", expense_words()).withColumn("suggested", F.coalesce("category", F.lit("")) == "")
    labelled, open_rows = rows.where(~F.col("suggested")), rows.where("suggested")
    frequent = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("rows")).agg(
        F.max_by("category", F.struct("rows", "category")).alias("frequent"))
    suggested = (open_rows.join(suggest_categories(open_rows, word_weights(labelled)), "words", "left")
                 .crossJoin(F.broadcast(frequent)).withColumn("category", F.coalesce("likeliest", "frequent")))
    return labelled.select(*ledger.columns, "suggested").union(suggested.select(*ledger.columns, "suggested"))
