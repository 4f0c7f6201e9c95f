"""Passages of evaluation items in training documents, found by winnowing.

Each text is reduced to the smallest hash of every ``WINDOW`` neighbouring
``GRAM``-word sequences.  Two texts that share ``GRAM + WINDOW - 1`` words in a
row, which is the length reported, have the same smallest hash there, so a join
of these few fingerprints misses nothing.  Around each hit the documents' word
sequences are then compared with the items' in full.  Everything runs as
DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table, saved, spare_name

PASSAGE_WORDS = 10
GRAM = 4
WINDOW = PASSAGE_WORDS - GRAM + 1
# Shorter items are names, numbers and brief answers, which any text may hold.
TELLING_WORDS = 6
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Fingerprints and passages of the items are broadcast up to this many rows (about 10 MB and 100 MB).
BROADCAST_FINGERPRINTS = 500_000
BROADCAST_PASSAGES = 500_000


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters, with A-Z in lower case; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, NOT_IN_WORDS), ""), F.array().cast("array<string>"))


def _hashed(texts: DataFrame) -> DataFrame:
    """Add ``words``, the hash of each (``h``) and the hash of each ``GRAM`` of them (``g``)."""
    hashed = texts.withColumn("words", words(F.col("text"))).withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    gram = lambda x, i: F.xxhash64(x, *(F.get("h", i + n) for n in range(1, GRAM)))
    return hashed.withColumn("g", F.transform("h", gram))


def _sequence_hash(length: int) -> Callable[[Column], Column]:
    """The hash of the ``length`` words from a place (from 0)."""
    return lambda i: F.xxhash64(F.lit(length), F.slice("h", i + 1, length))


def _places(length: int) -> Column:
    """All places from which ``length`` words follow."""
    last = F.size("h") - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Add ``fingerprints``: the winnowed hashes, and those of all sequences of the ``short`` lengths."""
    least = lambda column, step: F.transform(column, lambda x, i: F.least(x, F.get(column, i + step)))
    smallest = _hashed(texts).withColumn("m", least("g", 1)).withColumn("m", least("m", 2)).withColumn("m", least("m", WINDOW - 4))
    whole = [F.transform(_places(n), _sequence_hash(n)) for n in short]
    return smallest.withColumn("fingerprints", F.array_distinct(F.concat("m", *whole)))


def _broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if table.count() <= rows else table


def _passages(length: int, places: Column) -> Column:
    passage = lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"),
                                 F.array_join(F.slice("words", i + 1, length), " ").alias("passage"))
    return F.transform(places, passage)


# Arrays are unfolded by explode_outer below: for explode, Spark would add a filter on
# their size beneath the projections and so compute each array many times over.


def contaminated_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat passages of evaluation items.

    A passage is ``PASSAGE_WORDS`` consecutive words of an item, or all words of
    a shorter one.  Returns a row for each row of ``docs``: ``id_col``, ``mark``
    (a hash of the text), ``n_words``, ``hits`` (array of ``at, length``: places
    of passages, from 0) and ``items`` (ids of the items they belong to).  Null
    texts and texts without words hold no passage; items without words have
    none; repeated documents and items each count.
    """
    tests = saved(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                  .withColumn("n", F.size(words(F.col("text")))).where("n > 0"))
    short = sorted(r.n for r in tests.where(F.col("n") < PASSAGE_WORDS).select("n").distinct().collect())  # 9 at most
    full = fingerprints(tests.where(F.col("n") >= PASSAGE_WORDS), []).select(F.explode_outer("fingerprints").alias("f"))
    brief = _hashed(tests.where(F.col("n") < PASSAGE_WORDS)) \
        .select(F.xxhash64("n", "h").alias("f"))
    wanted = _broadcast_up_to(saved(full.union(brief).distinct()), BROADCAST_FINGERPRINTS)
    known = _hashed(tests).select("item", F.explode_outer(F.when(
        F.col("n") >= PASSAGE_WORDS, _passages(PASSAGE_WORDS, _places(PASSAGE_WORDS))).otherwise(
        F.array(F.struct(F.lit(0).alias("at"), F.col("n").alias("length"), F.array_join("words", " ").alias("passage"))))).alias("p"))
    known = _broadcast_up_to(saved(known.select("item", "p.length", "p.passage").distinct()), BROADCAST_PASSAGES)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("mark", F.xxhash64("text"))
    marked = saved(fingerprints(texts, short).select("id", "mark", F.size("words").cast("long").alias("n_words"), "fingerprints"))
    shared = marked.select("id", "mark", F.explode("fingerprints").alias("f")).join(wanted, "f") \
        .groupBy("id", "mark").agg(F.collect_set("f").alias("shared"))

    near = _hashed(texts.alias("t").join(shared.alias("s"), F.expr("t.id <=> s.id and t.mark = s.mark"))
                   .select("t.id", "t.mark", "t.text", "s.shared").dropDuplicates(["id", "mark"]))
    grams = F.filter(F.sequence(F.lit(0), F.size("h") - 1), lambda i: F.array_contains("shared", F.get("g", i)))
    around = F.array_distinct(F.flatten(F.transform(grams, lambda i: F.filter(
        F.sequence(i - (WINDOW - 1), i), lambda p: (p >= 0) & (p <= F.size("h") - PASSAGE_WORDS)))))
    in_shared = lambda hashed: lambda i: F.array_contains("shared", hashed(i))
    brief_places = [F.filter(_places(n), in_shared(_sequence_hash(n))) for n in short]
    candidates = F.concat(_passages(PASSAGE_WORDS, around), *(_passages(n, p) for n, p in zip(short, brief_places)))
    hits = (
        near.select("id", "mark", F.explode_outer(candidates).alias("p")).select("id", "mark", "p.*")
        .join(known, ["length", "passage"]).groupBy("id", "mark")
        .agg(F.collect_set(F.struct("at", "length")).alias("hits"), F.collect_set("item").alias("items"))
    )
    found = marked.drop("fingerprints").alias("m").join(hits.alias("h"), F.expr("m.id <=> h.id and m.mark = h.mark"), "left")
    return found.select(F.col("m.id").alias(id_col), "m.mark", "n_words", "hits", "items")


def _n_covered() -> Column:
    """How many words of a text lie in its ``hits``."""
    return F.size(F.array_distinct(F.flatten(F.transform("hits", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1)))))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of benchmark items, and of which items."""
    found = contaminated_passages(*(read_corpus_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words",
        F.coalesce(_n_covered(), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(names, ","), F.lit("")), 256).alias("items_sha256"),
        F.col("hits").isNotNull().alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a passage of an evaluation item.

    Items of fewer than ``TELLING_WORDS`` words only remove documents that
    consist of nothing but items.  Columns of any names stay as they are.
    """
    own, mark = spare_name(docs, "id"), spare_name(docs, "mark")
    telling = F.exists("hits", lambda p: p["length"] >= TELLING_WORDS) | (_n_covered() == F.col("n_words"))
    found = contaminated_passages(docs, items, id_col, text_col).where(F.col("hits").isNotNull() & telling) \
        .select(F.col(id_col).alias(own), F.col("mark").alias(mark)).distinct()
    return docs.join(found, F.col(id_col).eqNullSafe(F.col(own)) & (F.xxhash64(text_col) == F.col(mark)), "left_anti")
