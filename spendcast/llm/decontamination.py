"""Benchmark decontamination: which documents hold passages of benchmark items.

Windows as long as an item get a SimHash fingerprint of their words. Fingerprints are cut
into more blocks than they may differ in bits, so any two within the radius agree in some
block, and an index on blocks finds them all. The exact similarity of weighted word
shingles then decides. Only windows that share a shingle with the benchmark are looked
at: no other can be similar. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import documents_of, read_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.75
FINGERPRINT_BITS = 64
#: Passages at the similarity limit differ from an item in about 7 bits, deviation 2.5.
RADIUS = 19
#: Benchmark shingles and their places, or ids of documents with a hit, are sent to every task
#: up to this number; more are joined by key.
BROADCAST_SHINGLES = 1_000_000
WINDOWS_AT_ONCE = 4096


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, in order; empty for fewer words."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    ).otherwise(F.array().cast("array<long>"))


def simhash(hashes: Column) -> Column:
    """The bits that most of the given hashes have."""
    def bit(at: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + (
            F.call_function("shiftright", h, at).bitwiseAND(F.lit(1))).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(
            F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)), bit), F.lit(0).cast("long"),
                       lambda whole, one: whole.bitwiseOR(one))


def fingerprint_blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into one block more than the radius, each with its number."""
    edges = [FINGERPRINT_BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long")) * 64 + number
        for number, (low, high) in enumerate(zip(edges, edges[1:]))))


def short_passages(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """The first place in each document of items too short for a shingle; none without such items."""
    phrase = lambda words: F.array_join(words, " ")
    short = stored(items.where(F.size("words").between(1, SHINGLE_WORDS - 1)).select(
        "item_id", F.size("words").alias("n_words"), phrase("words").alias("phrase")).distinct(), "short-items")
    lengths = [row.n_words for row in short.select("n_words").distinct().collect()]
    if not lengths:
        return None
    if short.count() <= BROADCAST_SHINGLES:
        short = F.broadcast(short)

    def runs(n: int) -> Column:
        return F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda at: F.struct(
            at.alias("first_word"), phrase(F.slice("words", at + 1, n)).alias("phrase")))).otherwise(F.array())

    said = docs.select("doc_id", F.explode(F.concat(*map(runs, lengths))).alias("run")).select("doc_id", "run.*")
    first = said.join(short.select("phrase"), "phrase", "left_semi").groupBy("doc_id", "phrase").agg(
        F.min("first_word").alias("first_word"))
    return first.join(short, "phrase").select("doc_id", "item_id", "first_word", "n_words", F.lit(1.0).alias("similarity"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, first_word, n_words, similarity``.

    One row for each document and item: its most similar passage (the first, on ties). A
    shingle's weight is one over the number of items that hold it, scaled to a mean of one
    in each item; a passage is as similar as weighted or plain shingles say, whichever is
    more, so text that items share hides no near copy. Items of fewer than five
    words match where all their words stand in a row; null or empty texts match nothing; rows that share an id count as one
    document or item; other columns are ignored.
    """
    all_items = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))
    items = stored(all_items.where(F.size("words") >= SHINGLE_WORDS).select(
        "item_id", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("shingles"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")), "benchmark-items")
    items = items.withColumn("fingerprint", simhash(F.col("hashes"))).drop("hashes")
    places = stored(items.select(F.posexplode("shingles").alias("offset", "shingle"), "n_words", "item_id")
                    .groupBy("shingle").agg(F.collect_set(F.struct("offset", "n_words")).alias("places"),
                                            (1 / F.countDistinct("item_id")).alias("weight")), "benchmark-shingles")
    known = places.select("shingle", "places")
    if (places.agg(F.sum(1 + F.size("places"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    texts = documents_of(docs).where("doc_id is not null").select("doc_id", words_of(F.col("text")).alias("words"))
    short = short_passages(texts, all_items)
    # The outer form keeps the optimiser from testing the array's size by computing it anew.
    hits = texts.select("doc_id", F.posexplode_outer(shingles_of(F.col("words"))).alias("at", "shingle")).join(
        known, "shingle").select("doc_id", "at", F.explode("places").alias("place"))
    starts = stored(hits.select(
        "doc_id", F.greatest(F.lit(0), F.col("at") - F.col("place.offset")).alias("first_word"),
        F.col("place.n_words").alias("n_words")).distinct(), "benchmark-places")

    # From here on only documents with a hit count, and words only by their hashes.
    holders = stored(starts.select("doc_id").distinct(), "benchmark-holders")
    if holders.count() <= BROADCAST_SHINGLES:
        holders = F.broadcast(holders)
    held = documents_of(docs).join(holders, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words"))
    held = stored(held.select("doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                              shingles_of(F.col("words")).alias("shingles")), "benchmark-texts")
    # A long text's windows come in several rows, each cut out of it before the rows multiply.
    near_starts = starts.groupBy("doc_id", F.floor(F.col("first_word") / WINDOWS_AT_ONCE).alias("part")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("places"))
    cut = F.transform("places", lambda p: F.struct(
        p["first_word"].alias("first_word"), p["n_words"].alias("n_words"),
        F.slice("hashes", p["first_word"] + 1, p["n_words"]).alias("hashes"),
        F.slice("shingles", p["first_word"] + 1, p["n_words"] - SHINGLE_WORDS + 1).alias("shingles")))
    windows = held.join(near_starts, "doc_id").select("doc_id", F.explode_outer(cut).alias("w")).select("doc_id", "w.*")
    windows = stored(windows.dropDuplicates(["doc_id", "first_word", "n_words"]), "benchmark-windows")
    windows = stored(windows.withColumn("fingerprint", simhash(F.col("hashes"))).drop("hashes"), "fingerprints")

    def indexed(df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.explode(fingerprint_blocks(F.col("fingerprint"))))

    near = F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= RADIUS
    met = (indexed(windows.drop("shingles")).alias("w")
           .join(indexed(items.drop("shingles")).alias("i"),
                 (F.col("w.n_words") == F.col("i.n_words")) & (F.col("w.block") == F.col("i.block")) & near)
           .select("doc_id", "first_word", "w.n_words", "item_id").distinct())

    weights = items.select("item_id", F.explode(F.array_distinct("shingles")).alias("shingle")).join(
        places.select("shingle", "weight"), "shingle").groupBy("item_id").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("weighted"))
    full = met.join(windows.drop("fingerprint"), ["doc_id", "first_word", "n_words"]).join(weights, "item_id")
    total = lambda part: F.aggregate(part, F.lit(0.0), lambda sum_, s: sum_ + s["weight"])
    common = F.filter("weighted", lambda s: F.array_contains("shingles", s["shingle"]))
    either = F.size("weighted") + F.size(F.array_except("shingles", F.col("weighted.shingle")))
    mean = total(F.col("weighted")) / F.size("weighted")
    compared = full.select("doc_id", "item_id", "first_word", "n_words", F.greatest(
        F.size(common) / either, F.least(F.lit(1.0), total(common) / mean / either)).alias("similarity"))
    if short is not None:
        compared = compared.unionByName(short)
    best = compared.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words",
                       "best.similarity")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
