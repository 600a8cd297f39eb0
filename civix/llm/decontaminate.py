"""Benchmark decontamination through a positional inverted index of the training texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civix.llm.shared import BROADCAST_ROWS, broadcast_if_small, store

#: Rarest terms of a phrase whose posting lists are intersected before the phrase is compared in full.
RAREST = 2

#: In a near match one in so many words of a phrase may be missing, and as many others may stand between its words.
WORDS_A_CHANGE = 5

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, with A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BREAK), "")


def benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """(phrase, terms, items): every ``window`` consecutive words of an item, or all words of a shorter one."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (items.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("terms"))
            .groupBy("terms").agg(F.collect_set("item").alias("items")).select(F.concat_ws(" ", "terms").alias("phrase"), "terms", "items"))


def _frequency(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, postings): how often each of the terms stands in the texts; terms that never do have no row."""
    vocabulary = store(terms.select("term").distinct(), "terms")
    return (texts.select(F.explode("w").alias("term")).join(broadcast_if_small(vocabulary), "term", "left_semi")
            .groupBy("term").agg(F.count(F.lit(1)).alias("postings")))


def _exact_places(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(text_key, start, n, phrase, items): where phrases may stand, as their rarest terms do.

    The posting lists of each phrase's rarest terms are shifted by the terms' offsets and intersected.
    """
    terms = phrases.select("phrase", F.size("terms").alias("n"), F.posexplode("terms").alias("offset", "term"))
    by_rarity = Window.partitionBy("phrase").orderBy("postings", "offset")
    # A phrase with a term that no text holds can't occur, so only phrases with all their terms are looked up.
    rarest = store(terms.join(_frequency(texts, terms), "term").withColumn("known", F.count(F.lit(1)).over(Window.partitionBy("phrase")))
                   .where("known = n").withColumn("rank", F.row_number().over(by_rarity)).where(F.col("rank") <= RAREST)
                   .select("term", "phrase", "offset", F.pow(F.lit(2), F.col("rank") - 1).cast("int").alias("bit"),
                           (F.pow(F.lit(2), F.least("n", F.lit(RAREST))) - 1).cast("int").alias("all_bits")), "rarest")
    postings = texts.select("text_key", F.posexplode("w").alias("at", "term"))
    places = (postings.join(broadcast_if_small(rarest), "term")
              .groupBy("text_key", (F.col("at") - F.col("offset")).alias("start"), "phrase", "all_bits").agg(F.bit_or("bit").alias("bits"))
              .where("bits = all_bits and start >= 0"))
    return (places.join(broadcast_if_small(phrases.select("phrase", F.size("terms").alias("n"), "items")), "phrase")
            .select("text_key", "start", "n", "phrase", "items"))


def _near_places(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(text_key, hits): texts with stretches of n words that hold all but a few terms of a phrase.

    When at most m terms are missing, two of the m + 2 rarest are there, so only stretches with two of them near each
    other are compared in full.
    """
    distinct = F.array_distinct("terms")
    missing = F.floor(F.size(distinct) / WORDS_A_CHANGE).cast("int")
    # Phrases of one item overlap, so their rare terms are looked for together, each as one bit of 64.
    family = F.xxhash64(F.array_min("items"))
    phrases = store(phrases.select("phrase", distinct.alias("terms"), "items", family.alias("family"), missing.alias("missing"), (F.size(distinct) - missing).alias("need"),
                                   (F.size("terms") + F.floor(F.size("terms") / WORDS_A_CHANGE)).cast("int").alias("n")), "near-phrases")
    terms = phrases.select("phrase", "family", "n", "missing", F.explode("terms").alias("term"))
    by_rarity = Window.partitionBy("phrase").orderBy(F.coalesce("postings", F.lit(0)), "term")
    rarest = (terms.join(_frequency(texts, terms), "term", "left").withColumn("rank", F.row_number().over(by_rarity))
              .where(F.col("rank") <= F.col("missing") + 2)
              .withColumn("least", F.count(F.lit(1)).over(Window.partitionBy("phrase")) - F.col("missing"))
              .where("postings is not null").select("term", "phrase", "family", "n", "least"))
    number = F.dense_rank().over(Window.partitionBy("family", "n").orderBy("term")) - 1
    rarest = store(rarest.withColumn("number", number).withColumn("bit", F.expr("shiftleft(1L, number % 64)")).drop("number"), "near-rarest")
    # Terms of a phrase that share a bit can't be told apart, so one bit must do there.
    least = F.when(F.bit_count(F.bit_or("bit")) == F.count(F.lit(1)), F.min("least")).otherwise(1)
    masks = store(rarest.groupBy("phrase", "family", "n").agg(F.bit_or("bit").alias("mask"), least.alias("least")), "masks")
    fewest = masks.groupBy("family", "n").agg(F.min("least").alias("fewest"))
    families = store(rarest.select("term", "family", "n", "bit").distinct().join(fewest, ["family", "n"]), "families")
    block = F.floor(F.col("at") / F.col("n")).cast("int")
    # Each text is sent to one task once, where all its terms are counted. A stretch that begins in one block of n words
    # ends in the same or the next, so a term counts for its own and the one before.
    whole = texts.groupBy("text_key").agg(F.first("text").alias("text")).select("text_key", words(F.col("text")).alias("w"))
    stretches = (whole.select("text_key", F.posexplode("w").alias("at", "term")).join(broadcast_if_small(families), "term")
                 .select("text_key", "family", "n", "fewest", "bit", F.explode(F.array(block, block - 1)).alias("block")).where("block >= 0")
                 .groupBy("text_key", "family", "n", "block", "fewest").agg(F.bit_or("bit").alias("bits")).where(F.bit_count("bits") >= F.col("fewest")))
    places = (stretches.join(broadcast_if_small(masks), ["family", "n"]).where(F.bit_count(F.col("bits").bitwiseAND(F.col("mask"))) >= F.col("least"))
              .select("text_key", "phrase", "block"))
    # These stretches begin at ``start`` or at one of the n - 1 words after it.
    place = F.struct((F.col("block") * F.col("n")).alias("start"), "n", "terms", "need", "items")
    listed = places.join(broadcast_if_small(phrases), "phrase").groupBy("text_key").agg(F.collect_list(place).alias("places"))
    return listed.join(whole, "text_key").select("text_key", _near_hits(F.col("places")).alias("hits")).where(F.size("hits") > 0)


def _exact_hits(places: Column) -> Column:
    return F.filter(places, lambda p: F.concat_ws(" ", F.slice("w", p["start"] + 1, p["n"])) == p["phrase"])


def _near_hits(places: Column) -> Column:
    def first(p: Column) -> Column:
        starts = F.sequence(p["start"], p["start"] + p["n"] - 1)
        start = F.get(F.filter(starts, lambda s: F.array_contains(p["terms"], F.get("w", s))
                               & (F.size(F.array_intersect(F.slice("w", s + 1, p["n"]), p["terms"])) >= p["need"])), F.lit(0))
        return F.struct(start.alias("start"), p["n"].alias("n"), p["items"].alias("items"))

    found = F.filter(F.transform(places, first), lambda p: p["start"].isNotNull())
    return F.transform(found, lambda p: F.struct(p["start"].alias("start"), F.least(p["n"], F.size("w") - p["start"]).alias("n"), p["items"].alias("items")))


def _hits(docs: DataFrame, benchmark: DataFrame, window: int, near: bool) -> DataFrame:
    """(doc_id, n_words, hits): every document with the places (start, n, items) of benchmark phrases in it."""
    phrases = store(benchmark_phrases(benchmark, window), "phrases")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", words(F.col("text")).alias("w"))
    if near:
        places = _near_places(texts, phrases)
    else:
        places = _exact_places(texts, phrases)
        places = places.groupBy("text_key").agg(F.collect_list(F.struct(*places.columns[1:])).alias("hits"))
    places = store(places.withColumn("size", F.size("hits")), "places")
    # A text has a row of its own here, so the size of this table is the number of its places.
    few = (places.agg(F.sum("size")).first()[0] or 0) <= BROADCAST_ROWS
    found = texts.join(F.broadcast(places) if few else places, "text_key", "left")
    hits = F.coalesce("hits", F.array())
    return found.select("doc_id", F.size("w").cast("long").alias("n_words"), (hits if near else _exact_hits(hits)).alias("hits"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: bool = False) -> DataFrame:
    """One row per match: doc_id, item_id, start and n_words, the place in the document's words, counted from 0.

    An exact match is an occurrence of a benchmark phrase (see ``benchmark_phrases``). With ``near``, a match is a
    stretch that begins with a word of a phrase and holds its words in any order, though a fifth of them may be missing and as many others
    may stand between: 8 of 10 different words within 12. Every exact match lies in a near one. Items without an id
    have a null item_id.
    """
    found = _hits(docs, benchmark, window, near).select("doc_id", F.explode("hits").alias("hit"))
    return found.select("doc_id", F.explode_outer("hit.items").alias("item_id"), F.col("hit.start").alias("start"), F.col("hit.n").alias("n_words")).distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    A word is hit when it lies inside any match (see ``benchmark_passages``, also for ``near``); n_items counts the
    items with matches, and items_sha256 digests their sorted, comma-joined ids. Null texts have no words. Items
    without an id hit words but are not counted. Repeated documents and items change nothing for the others. Other
    columns are ignored.
    """
    found = _hits(docs, benchmark, window, near)
    positions = F.flatten(F.transform("hits", lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1)))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda p: p["items"]))))
    return (found.select("doc_id", "n_words", F.size(F.array_distinct(positions)).cast("long").alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
