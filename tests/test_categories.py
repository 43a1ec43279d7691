"""Suggested expense categories: against a plain count in Python, and on labels held back."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from spendcast.operators.categories import PRIOR_ROWS, categorised
from spendcast.plans import ledger


def words_of(title, description):
    return {(place, word) for place, text in (("t", title), ("d", description))
            for word in re.findall(r"[a-z0-9]+", (text or "").lower())}


def plain_suggestions(rows):
    """The rows' categories by direct counting; ``rows`` hold title, description and category."""
    sizes, seen = Counter(), defaultdict(Counter)
    for title, description, category in rows:
        if category:
            sizes[category] += 1
            for word in words_of(title, description):
                seen[word][category] += 1
    out = []
    for title, description, category in rows:
        words, best = words_of(title, description), None
        for c in {c for w in words for c in seen[w]} if not category else ():
            score = math.log(sizes[c]) + sum(math.log((seen[w][c] + PRIOR_ROWS) / (sizes[c] + 2 * PRIOR_ROWS)) for w in words)
            best = max(best or (-math.inf,), (round(score, 7), sizes[c], c))
        usual = max(((n, c) for c, n in sizes.items()), default=(0, None))[1]
        out.append((title, description, category or (best[2] if best else usual), not category))
    return out


def test_suggestions_equal_plain_counting(spark):
    # A made-up register: words shared between categories, unknown words, NULL and empty texts.
    rows = [("Corner shop", "milk", "Groceries"), ("Corner shop", "bread", "Groceries"), ("Corner bar", "beer", "Restaurant"),
            ("Bus", None, "Travel"), ("Train", "to the shop", "Travel"), ("corner SHOP", "Milk", None), ("Bar", "beer", ""),
            ("bar", "BEER", None), ("unheard", "of", None), (None, None, None), ("", "", ""), ("Bus bar", "milk", None)]
    table = spark.createDataFrame(rows, "title string, description string, category string")
    got = categorised(table).select("title", "description", "category", "suggested")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_suggestions(rows), key=repr)
    unlabelled = categorised(table.withColumn("category", F.lit(None).cast("string")))
    assert unlabelled.count() == len(rows) == unlabelled.where("category is null and suggested").count()
    assert categorised(table.limit(0)).count() == 0


def test_held_back_labels_return(spark, sf01):
    rows = ledger.categorise_expenses(spark, sf01)
    assert rows.count() == ledger.load_ledger(spark, sf01).count() and rows.where("category is null").count() == 0
    known = rows.where("not suggested").drop("suggested").withColumn("own", F.col("category")).cache()
    back = F.pmod(F.xxhash64("expense_date", "title", "description", "net_cost"), F.lit(10)) == 0
    hidden = categorised(known.withColumn("category", F.when(~back, F.col("category")))).where("suggested")
    n, right = hidden.agg(F.count("*"), F.count_if(F.col("own") == F.col("category"))).first()
    usual = hidden.groupBy("own").count().agg(F.max("count")).first()[0]
    assert n > 100 and right > 1.5 * usual


def test_odd_registers_keep_every_row(spark, odd):
    rows = ledger.categorise_expenses(spark, odd)
    assert rows.count() == ledger.load_ledger(spark, odd).count()
    texts = rows.where("suggested").groupBy(F.lower("title"), F.lower("description")).agg(F.count_distinct("category").alias("n"))
    assert texts.where("n > 1").count() == 0
