"""Near-duplicate texts by the overlap of their word shingles, found through MinHash.

A text's set of shingles is condensed into a signature of ``POSITIONS`` minima
of ``8`` bits each.  Two sets with the wanted overlap differ in few positions;
``most_errors`` gives the number that they exceed once in a million pairs.  All
signatures within that distance are found by a multi-index join: the signature
is cut into chunks, and since the errors of a pair spread over all chunks, some
chunk has no more than its share of them.  Every way to leave out that many
positions of a chunk is one key of an ordinary shuffle.

What shares a key is confirmed on the full sets.  First each row of a key meets
only the key's smallest one, which joins large groups of copies at the cost of
one comparison a row.  Then only keys that still hold several groups are
compared further, each neighbourhood of such keys in blocks of bounded size.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.components import connected_components
from alarmscope.llm.tables import read_corpus_table, saved
from alarmscope.llm.words import mixed, parts, split_words, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
POSITIONS = 96
CHUNK = 6  # positions; a chunk fits into the lower 48 bits of a key
MISSED = 1e-6  # share of pairs just at the wanted overlap whose signatures may differ too much
BLOCK_SHINGLES = 2_000_000  # of a neighbourhood that are compared in one task, twice over

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = (np.random.default_rng(11).integers(0, 1 << 32, POSITIONS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def most_errors(percent: int) -> int:
    """The number of differing positions that sets with an overlap of ``percent`` exceed with a chance of ``MISSED``."""
    differ, left = 1 - percent / 100, 1.0
    for errors in range(POSITIONS + 1):
        left -= comb(POSITIONS, errors) * differ ** errors * (1 - differ) ** (POSITIONS - errors)
        if left < MISSED:
            return errors
    return POSITIONS


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; none for a text without words."""
    words = split_words(texts)
    hashes, places = word_hashes(words), np.maximum(len(words.start) - shingle_words + 1, 0)
    joined = np.zeros(places, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(shingle_words):
            joined = mixed(joined * _STEP + hashes[i: i + places])
    found = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= shingle_words:
            found.append(np.unique(joined[a: b - shingle_words + 1]))
        else:  # the whole text is one shingle
            one = np.zeros(min(1, b - a), np.uint64)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    one = mixed(one * _STEP + h)
            found.append(one)
    return found


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``POSITIONS`` bytes for each set; sets must not be empty."""
    out = np.empty((len(sets), POSITIONS), np.uint8)
    if sets:
        low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        first, turned = np.cumsum([0, *map(len, sets[:-1])]), np.empty_like(low)
        for k, factor in enumerate(_FACTORS):
            np.multiply(low, factor, out=turned)
            out[:, k] = mixed(np.minimum.reduceat(turned, first).astype(np.uint64) + _STEP).astype(np.uint8)
    return out


def condensed(text: Column, shingle_words: int) -> Column:
    """``node, n_shingles, signature``: a hash of the text's set of shingles, its size and its minima.

    Texts without words have no node.
    """

    @F.arrow_udf("node long, n_shingles long, signature binary")
    def condense(texts: pa.Array) -> pa.Array:
        node, size, signature = [], [], []
        for a, b in parts(texts):
            sets = shingle_sets(texts[a:b], shingle_words)
            filled = [s for s in sets if len(s)]
            rows = iter(_signatures(filled))
            with np.errstate(over="ignore"):
                node += [int(mixed(s).sum().view(np.int64)) if len(s) else None for s in sets]
            size += map(len, sets)
            signature += [next(rows).tobytes() if len(s) else None for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(signature, pa.binary())], ["node", "n_shingles", "signature"])

    return condense(text)


def _key_masks(errors: int) -> list[tuple[int, int]]:
    """Chunk and positions kept of each key.

    Errors are allowed to chunks so that their numbers, plus one each, exceed
    ``errors``: then no pair can have more than allowed in all of them.
    """
    chunks = POSITIONS // CHUNK
    allowed = [(errors + 1 + i) // chunks - 1 for i in range(chunks)]
    return [(i, sum(1 << p for p in kept)) for i, n in enumerate(allowed) if 0 <= n < CHUNK for kept in combinations(range(CHUNK), CHUNK - n)]


def _keys(signature: Column, errors: int) -> Column:
    masks = _key_masks(errors)

    @F.arrow_udf("array<long>")
    def keys(signatures: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, POSITIONS // CHUNK, CHUNK)
        chunks = sum(rows[:, :, p].astype(np.int64) << (8 * p) for p in range(CHUNK))
        out = np.empty((len(rows), len(masks)), np.int64)
        for i, (chunk, kept) in enumerate(masks):
            bits = sum(0xFF << (8 * p) for p in range(CHUNK) if kept >> p & 1)
            out[:, i] = (chunks[:, chunk] & bits) | kept << 48 | chunk << 54
        first = np.arange(0, out.size + 1, len(masks), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(first), pa.array(out.ravel()))

    return keys(signature)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets overlap enough."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}"))
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _across(group: pa.Table, percent: int, errors: int) -> pa.Table:
    """Links that join different groups of one neighbourhood, or of two blocks of it."""
    node, block = group.column("node").to_numpy(), group.column("block").to_numpy()
    part = np.unique(group.column("component").to_numpy(), return_inverse=True)[1]
    signature = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, POSITIONS)
    shingles = group.column("shingles").combine_chunks()
    first = np.cumsum([0, *shingles.value_lengths().to_pylist()])
    size, two_blocks = np.diff(first), block.min() != block.max()
    number = np.unique(shingles.flatten().to_numpy(zero_copy_only=False), return_inverse=True)[1]
    own, links = np.zeros(number.max() + 1, bool), []
    for x in np.flatnonzero(part != np.bincount(part).argmax()):  # every pair of two groups has such a side
        near = (part != part[x]) & (100 * np.minimum(size, size[x]) >= percent * np.maximum(size, size[x]))
        if two_blocks:
            near &= block != block[x]
        near = np.flatnonzero(near)
        near = near[(signature[near] != signature[x]).sum(axis=1) <= errors]
        own[number[first[x]: first[x + 1]]] = True
        for y in near:
            if part[x] != part[y]:
                shared = np.count_nonzero(own[number[first[y]: first[y + 1]]])
                if 100 * shared >= percent * (size[x] + size[y] - shared):
                    links.append((node[x], node[y]))
                    part[part == part[y]] = part[x]
        own[number[first[x]: first[x + 1]]] = False
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table([a, b], names=["a", "b"])


def overlap_links(prints: DataFrame, texts: DataFrame, shingle_words: int, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links ``a, b`` that join all nodes whose sets overlap by ``percent`` or more.

    ``prints`` has one row ``node, id, n_shingles, signature`` for each set and
    ``texts`` the ``id, text`` of the rows that they come from.
    """
    errors = most_errors(percent)
    keyed = prints.select("node", F.explode(_keys(F.col("signature"), errors)).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    rows = saved(keyed.join(leaders, "key"))
    if rows.isEmpty():
        return rows.select(F.col("node").alias("a"), F.col("node").alias("b"))

    @F.arrow_udf("long")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, POSITIONS) for s in (left, right))
        return pa.array((a != b).sum(axis=1))

    nodes = rows.select("node").distinct()
    wanted = prints.join(nodes, "node", "left_semi").select("id", F.col("node").alias("expected"))

    @F.arrow_udf("node long, shingles array<long>")
    def full_set(rest: pa.Array) -> pa.Array:
        done = []
        for a, b in parts(rest):
            sets = shingle_sets(rest[a:b], shingle_words)
            with np.errstate(over="ignore"):
                node = pa.array([int(mixed(s).sum().view(np.int64)) for s in sets], pa.int64())
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            first = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
            done.append(pa.StructArray.from_arrays([node, pa.ListArray.from_arrays(first, pa.array(flat))], ["node", "shingles"]))
        return pa.concat_arrays(done)

    sets = saved(texts.join(wanted, "id").select("expected", full_set(F.col("text")).alias("s")).where("s.node = expected")
                 .select("s.*").dropDuplicates(["node"]))
    side = lambda c: prints.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"s_{c}"))
    stars = rows.select(F.col("leader").alias("a"), F.col("node").alias("b")).where("a <> b").distinct() \
        .join(side("a"), "a").join(side("b"), "b") \
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).where(distance("s_a", "s_b") <= errors)
    links = saved(_confirmed(stars.select("a", "b"), sets, percent))

    groups = connected_components(links)
    grouped = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    left = saved(grouped.join(several, "key", "left_semi").select("node", "leader", "component").distinct())
    around = connected_components(left.select(F.col("leader").alias("a"), F.col("node").alias("b")))
    members = left.select("node", "component").distinct().join(around.withColumnRenamed("component", "around"), "node") \
        .join(prints.select("node", "n_shingles", "signature"), "node")
    blocks = members.groupBy("around").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = members.join(blocks, "around").withColumn("block", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).join(sets, "node") \
        .select("around", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "component", "block", "signature", "shingles")
    across = dealt.groupBy("around", "low", "high").applyInArrow(lambda group: _across(group, percent, errors), "a long, b long")
    return links.unionByName(across)


def overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                   percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; a text of fewer than ``shingle_words`` words is one shingle.
    Two texts are linked if they share at least ``percent`` per cent of the
    shingles that either has.  ``component_id`` is the smallest id (BIGINT)
    reachable over links, the row's own included.  Rows without words, null
    texts among them, are linked with nothing.  A row is judged by its text
    alone, so two rows of one id may belong to different groups; a row without
    an id gets the group of its text, or null if no row with an id is in it.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = saved(texts.select("id", condensed(F.col("text"), shingle_words).alias("p")).select("id", "p.*"))
    distinct = saved(prints.where("node is not null and id is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")))
    groups = connected_components(overlap_links(distinct, texts, shingle_words, percent, block_shingles))
    named = distinct.join(groups, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("id").alias("first_id"))
    found = named.join(first, "component").select("node", "first_id")
    return prints.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("component_id"))


def overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles of three words, its group at 85 per cent, and whether it is the group's first."""
    groups = overlap_groups(read_corpus_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
