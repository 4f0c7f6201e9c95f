"""Phrases whose words stand together more often than their counts explain, by dynamic itemset counting.

The corpus is dealt to shards that are scanned in turn, over and over.  Single
words are counted from the start.  A longer phrase becomes active once both
phrases that it consists of, less its last and less its first word, have been
seen often enough, at whatever shard that is, and is then counted for exactly
one cycle of shards.  So phrases of all lengths are counted in the same scans,
and most rare ones never are.

What has been seen often enough is told to the scans by a bitmap of fixed size.
A false hit in it activates a phrase early, which costs time but no accuracy:
the bitmaps of each scan alone decide when a phrase starts and when its cycle
is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmscope.llm.packed import bucket_edges, buckets_for
from alarmscope.llm.tables import Rounds, read_corpus_table, saved
from alarmscope.llm.words import mixed, parts, split_words, word_hashes

MAX_WORDS = 3
MIN_COUNT = 10
ENCLOSED_PERCENT = 50
TOP = 2000
SHARDS = 3
BITMAP_BITS = 1 << 24
PART_BYTES = 3_000_000  # of text that a task counts at a time
RANKED_APART = 64  # groups in which a language's phrases are ranked before all are
HELD = 500_000  # counts that a merging task holds besides twice those that it keeps

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_CLASSES = np.where(BREAKS, 0, 1).astype(np.uint8)
_CLASSES[[0x20, 0x09]] = 0
_TURN = 21


def _places(texts: pa.Array, langs: pa.Array) -> Iterator[tuple]:
    """Parts of the texts: words, their keys (which differ between languages) and whether the next word is in one piece with them."""
    lang = langs.to_numpy(zero_copy_only=False).view(np.uint64)
    for a, b in parts(texts, PART_BYTES):
        words = split_words(texts[a:b], _CLASSES)
        breaks = np.cumsum(BREAKS[words.data], dtype=np.int32)
        near = np.append(breaks[words.start[1:]] == breaks[words.end[:-1] - 1], False)[: len(words.start)]
        yield lang[a:b], words, mixed(word_hashes(words) ^ np.repeat(lang[a:b], np.diff(words.first))), near


def _longer(phrase: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word each."""
    return (phrase << np.uint64(_TURN) | phrase >> np.uint64(64 - _TURN)) ^ words


def _key(words: Column) -> Column:
    """The key of a phrase given as an array of its words' keys."""
    turned = lambda key: F.shiftleft(key, _TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - _TURN))
    return F.aggregate(words, F.lit(0).cast("long"), lambda key, word: turned(key).bitwiseXOR(word))


def _marked(bitmap: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    at = phrase & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


_COUNTS = "size int, bucket int, phrases binary, heads binary, counts binary"


def _count_rows(size: int, phrases: np.ndarray, heads: np.ndarray, n: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted phrases, the phrases that they are without their last word (for single words their language) and counts, one row a bucket."""
    edges = bucket_edges(phrases, buckets)
    filled = np.flatnonzero(np.diff(edges))
    n = n.astype(np.min_scalar_type(n.max(initial=0)))
    cut = lambda x, pack=np.ndarray.tobytes: pa.array([pack(x[edges[b]: edges[b + 1]]) for b in filled], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(filled), size, np.int32)), pa.array(filled.astype(np.int32)), cut(phrases), cut(heads, _listed), cut(n)],
                                      ["size", "bucket", "phrases", "heads", "counts"])


def _listed(heads: np.ndarray) -> bytes:
    """Heads as places in the list of different ones, which takes less than half as many bytes: many phrases share one."""
    if not len(heads):
        return b""
    each, at = np.unique(heads, return_inverse=True)
    return np.uint64(len(each)).tobytes() + each.tobytes() + at.astype(np.min_scalar_type(len(each))).tobytes()


def _unlisted(raw: bytes) -> np.ndarray:
    if not raw:
        return np.zeros(0, np.uint64)
    size = int(np.frombuffer(raw, np.uint64, 1)[0])
    return np.frombuffer(raw, np.uint64, size, 8)[np.frombuffer(raw, np.min_scalar_type(size), offset=8 * (size + 1))]


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    phrases = np.frombuffer(row["phrases"], np.uint64)
    return phrases, _unlisted(row["heads"]), np.frombuffer(row["counts"], f"u{len(row['counts']) // len(phrases)}")


def _together(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each phrase once, with its head and the sum of its counts."""
    phrases, heads, n = map(np.concatenate, zip(*held))
    order = np.argsort(phrases, kind="stable")
    phrases = phrases[order]
    first = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1])[: len(phrases)])
    return phrases[first], heads[order[first]] if len(heads) else heads, np.add.reduceat(n[order], first, dtype=np.int64) if len(n) else n


def _counted(batches: Iterator[pa.RecordBatch], max_words: int, buckets: int, words_too: bool, now: np.ndarray,
             cycle_ago: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Active phrases by size; size 0 stands for all words of a language."""
    for batch in batches:
        for lang, words, keys, near in _places(batch["text"], batch["lang_key"]):
            if words_too:
                none = np.zeros(0, np.uint64)
                yield _count_rows(0, *_together([(lang, none, np.diff(words.first))]), buckets)
                found, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield _count_rows(1, found, np.repeat(lang, np.diff(words.first))[first], n, buckets)
            phrase, whole = keys, np.ones(len(keys), bool)
            for size in range(2, max_words + 1):
                if len(phrase) < 2:
                    break
                hits = [(m := _marked(bitmap, phrase))[:-1] & m[1:] for bitmap in (now, cycle_ago)]
                whole = whole[:-1] & near[size - 2: size - 2 + len(whole) - 1]
                head, phrase = phrase[:-1], _longer(phrase[:-1], keys[size - 1:])
                at = np.flatnonzero(whole & hits[0] & ~hits[1])
                found, first, n = np.unique(phrase[at], return_index=True, return_counts=True)
                yield _count_rows(size, found, head[at[first]], n, buckets)


def _merged(batches: Iterator[pa.RecordBatch], min_count: int, complete: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for the rows of a bucket; phrases of a complete size stay only if they are frequent."""
    held, rows, size = [], 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            size = row["size"]
            held.append(_unpacked(row))
            rows += len(held[-1][0])
            if rows > 2 * len(held[0][0]) + HELD:
                held = [_together(held)]
                rows = len(held[0][0])
    phrases, heads, n = _together(held)
    stay = (n >= min_count) | (size > complete) | (size == 0)
    yield _count_rows(size, phrases[stay], heads[stay] if len(heads) else heads, n[stay], buckets)


def _frequent(counts: DataFrame, min_count: int) -> DataFrame:
    """``size, key, head, n`` of the phrases seen often enough, and of all languages as size 0."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                phrases, heads, n = _unpacked(row)
                stay = (n >= min_count) | (row["size"] == 0)
                heads = heads if len(heads) else np.zeros_like(phrases)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(stay.sum(), row["size"], np.int32)), *(pa.array(x[stay].view(np.int64)) for x in (phrases, heads)), pa.array(n[stay].astype(np.int64))],
                    ["size", "key", "head", "n"])

    return counts.mapInArrow(rows, "size int, key long, head long, n long")


def _bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """The rows' ``key`` as set bits; what reaches this process has a fixed size."""
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    rows = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, shards: int = SHARDS,
                  bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """``size, key, head, n``: all phrases of ``docs`` (``text, lang_key``) that occur ``min_count`` times or more.

    Size 0 gives the number of words of the language ``key``; ``head`` is the
    phrase without its last word, or the language of a single word.
    """
    spark = docs.sparkSession
    buckets = buckets_for(docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0])
    counts, bitmaps, step = None, [np.zeros(bitmap_bits // 64, np.uint64)], 0
    with Rounds(spark, "phrase_shards") as shard_files, Rounds(spark, "phrase_counts") as rounds:
        dealt = shard_files.keep(docs.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")), "shard")
        while step < shards or not np.array_equal(bitmaps[-1], bitmaps[0]):
            now, cycle_ago = bitmaps[-1], bitmaps[0] if step >= shards else np.zeros_like(bitmaps[0])
            words_too = step < shards
            found = dealt.where(F.col("shard") == step % shards).select("text", "lang_key").mapInArrow(
                lambda batches: _counted(batches, max_words, buckets, words_too, now, cycle_ago), _COUNTS)
            step += 1
            complete = step // shards  # sizes whose last phrases have had their cycle

            def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                return _merged(batches, min_count, complete, buckets)

            counts = rounds.keep((found if counts is None else counts.unionByName(found)).groupBy("size", "bucket").applyInArrow(merge, _COUNTS))
            growing = _frequent(counts.where(F.col("size").between(1, max_words - 1)), min_count)
            bitmaps = [*bitmaps, _bitmap(growing, bitmap_bits)][-shards - 1:]
        shard_files.clear()
    return _frequent(counts, min_count)


def _with_words(counts: DataFrame, max_words: int) -> DataFrame:
    """``key, lang_key, words, a`` of all phrases of several words: a phrase's key less that of its head gives its last word."""
    turned = F.shiftleft("head", _TURN).bitwiseOR(F.shiftrightunsigned("head", 64 - _TURN))
    known = counts.where("size = 1").select("key", F.col("head").alias("lang_key"), F.array("key").alias("words"), F.col("n").alias("a"))
    found = known.where("false")
    for size in range(2, max_words + 1):
        heads = known.select(F.col("key").alias("head"), "lang_key", F.col("words").alias("before"))
        known = saved(counts.where(F.col("size") == size).withColumn("last", F.col("key").bitwiseXOR(turned)).join(heads, "head")
                      .select("key", "lang_key", F.concat("before", F.array("last")).alias("words"), F.col("n").alias("a")))
        found = found.unionByName(known)
    return found


def _spelled(docs: DataFrame, words: DataFrame, bitmap_bits: int) -> DataFrame:
    """``word, spelling`` of the words with these keys (``key``), and perhaps of others."""
    bitmap = _bitmap(words, bitmap_bits)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.uint64)
        for batch in batches:
            for _, words, keys, _ in _places(batch["text"], batch["lang_key"]):
                at = np.flatnonzero(_marked(bitmap, keys))
                new, first = np.unique(keys[at], return_index=True)
                fresh = ~np.isin(new, told, assume_unique=True)
                new, at, raw = new[fresh], at[first[fresh]], words.data.tobytes()
                told = np.concatenate([told, new])
                text = pa.array([raw[a:b] for a, b in zip(words.start[at], words.end[at])], pa.binary()).cast(pa.string(), safe=False)
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), text], ["word", "spelling"])

    return docs.mapInArrow(spell, "word long, spelling string").distinct()


def _leading(phrases: DataFrame, top: int) -> DataFrame:
    """The phrases that can be among the ``top`` of their language, whatever their spelling: ties with the last of them stay.

    A language's phrases are first ranked in groups, so that no task ranks them all.
    """
    for group in ([F.pmod("key", F.lit(RANKED_APART))], []):
        order = Window.partitionBy("lang_key", *group).orderBy(F.desc("cut.score"), F.desc("a"))
        phrases = phrases.withColumn("place", F.rank().over(order)).where(F.col("place") <= top).drop("place")
    return phrases


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 enclosed_percent: int = ENCLOSED_PERCENT, top: int = TOP, shards: int = SHARDS, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into pieces at ``.,;:!?`` and line ends, and these into
    words at spaces and tabs, with A-Z in lower case.  ``a`` counts a phrase,
    ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language; ``score`` is a million times a * a / (l * r), rounded down.  A
    phrase is left out if a longer one accounts for ``enclosed_percent`` or
    more of its occurrences.  Equal scores are ranked by ``a`` and then by the
    phrase's bytes.  A null language is ``und``; null and empty texts hold no
    words.  Repeated rows count each time.  Other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(lang).alias("lang_key"))
    found = phrase_counts(rows, max_words, min_count, shards, bitmap_bits)
    counts = saved(found)
    phrases = _with_words(counts, max_words)

    cuts = phrases.select("key", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda key, count: counts.where("size > 0").select(F.col("key").alias(key), F.col("n").alias(count))
    scored = cuts.withColumn("first", _key(F.slice("words", F.lit(1), F.col("k")))) \
        .withColumn("rest", _key(F.slice("words", F.col("k") + 1, F.lit(max_words)))) \
        .join(part("first", "l"), "first").join(part("rest", "r"), "rest") \
        .withColumn("score", F.expr("cast(1000000 as decimal(38,0)) * cast(a as decimal(19,0)) * cast(a as decimal(19,0)) "
                                    "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")) \
        .groupBy("key").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: _key(F.slice("words", at, size)))))
    enclosing = phrases.where("size(words) > 2").select(F.explode(spans).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    langs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key")).distinct()
    totals = counts.where("size = 0").select(F.col("key").alias("lang_key"), "n").join(langs, "lang_key")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.join(scored, "key").join(enclosing, "key", "left") \
        .where(F.expr(f"longer is null or 100 * longer < {int(enclosed_percent)} * a")).select("key", "lang_key", "words", "a", "cut")
    kept = saved(_leading(ranked, top))
    spelled = saved(_spelled(rows, kept.select(F.explode("words").alias("key")), bitmap_bits))
    for i in range(max_words):
        one = spelled.select(F.col("word").alias(f"w{i}"), F.col("spelling").alias(f"s{i}"))
        kept = kept.withColumn(f"w{i}", F.get("words", F.lit(i))).join(one, f"w{i}", "left")
    return kept.withColumn("phrase", F.concat_ws(" ", *(f"s{i}" for i in range(max_words)))).join(totals, "lang_key") \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two and three words in all documents."""
    return collocations(read_corpus_table(spark, tables_dir, "documents"))
