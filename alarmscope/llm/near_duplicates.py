"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are compared by pigeonring filtering.  The 64 bits are cut into
segments that stand in a ring.  If two fingerprints differ in at most ``k``
bits, then from some segment on, every chain of ``l`` consecutive segments
holds at most ``l * k / segments`` of the differences.  As long as that budget
is below one, the chain must be equal, so it serves as the key of an ordinary
shuffle; the longer chains then prune most of the pairs that share a key, and
the whole ring is the exact Hamming test.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.components import connected_components
from alarmscope.llm.tables import read_corpus_table, saved

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 5
# Fingerprints that share a key are compared pair by pair in one task up to this many.
COMPARED_TOGETHER = 20_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text's SimHash as BIGINT: bit i is set if it is set in over half of the shingle hashes.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; a shingle is ``shingle_words`` of them joined by spaces, hashed
    by XXH64 with seed 42, and counts as often as it occurs.  A shorter text is
    one shingle; a null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.uint64)
        for row, text in enumerate(texts.cast(pa.binary())):
            words = (text.as_py() or b"").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = [0, *ends[: len(words) - shingle_words].tolist()] if len(words) > shingle_words else [0]
            stops = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
            hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(starts))
            counts = np.zeros(BITS, np.int64)
            for at in range(0, len(hashes), 1 << 16):
                part = np.ascontiguousarray(hashes[at: at + (1 << 16)].astype(">u8"))
                counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            out[row] = np.packbits(counts * 2 > len(hashes)).view(">u8")[0]
        return pa.array(out.view(np.int64))

    return fingerprint(text)


def _segments(segments: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [i * BITS // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:])]


def _chain_key(fingerprint: Column, start: int, length: int, segments: int) -> Column:
    """The fingerprint with all bits outside ``length`` segments from ``start`` cleared."""
    mask = 0
    for i in range(start, start + length):
        first, width = _segments(segments)[i % segments]
        mask |= ((1 << width) - 1) << first
    return fingerprint.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def _ring_links(batches: Iterator[pa.RecordBatch], max_bits: int, segments: int) -> Iterator[pa.RecordBatch]:
    """Links among rows ``start, key, node, fingerprint`` sorted by the first two."""
    width = _segments(segments)

    def links(rows: pa.Table) -> pa.RecordBatch:
        start, key, node = (rows[c].to_numpy() for c in ("start", "key", "node"))
        bits = rows["fingerprint"].to_numpy().view(np.uint64)
        label = np.arange(len(node))
        step, left = 1, np.arange(len(node) - 1)
        while len(left := left[left + step < len(node)]):
            left = left[(start[left] == start[left + step]) & (key[left] == key[left + step])]
            differ = bits[left] ^ bits[left + step]
            near = np.bitwise_count(differ) <= max_bits
            spent, ok = np.zeros(near.sum(), np.int64), np.ones(near.sum(), bool)
            a, differ = left[near], differ[near]
            for n in range(segments):
                at = (start[a] + n) % segments
                first, size = (np.array([w[k] for w in width], np.uint64)[at] for k in (0, 1))
                spent += np.bitwise_count((differ >> first) & ((np.uint64(1) << size) - np.uint64(1)))
                ok &= spent * segments <= (n + 1) * max_bits
            _join(label, a[ok], a[ok] + step)
            step += 1
        root = _roots(label)
        moved = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[root[moved]]), pa.array(node[moved])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:  # cut only where the key changes
        start, key = batch["start"].to_numpy(), batch["key"].to_numpy()
        edges = np.flatnonzero((start[1:] != start[:-1]) | (key[1:] != key[:-1]))
        if len(edges):
            cut = int(edges[-1]) + 1
            yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield links(pa.Table.from_batches(held))


def _roots(label: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := label[label], label):
        label = up
    return label


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair in ``label``, where every row points at an earlier row of its group."""
    while len(a):
        root = _roots(label)
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        label[:] = root
        np.minimum.at(label, high[apart], low[apart])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
                      compared_together: int = COMPARED_TOGETHER) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row ``node, fingerprint`` for each fingerprint.  Not
    every close pair becomes a row, but each one is connected by rows.  Keys
    shared by more than ``compared_together`` fingerprints are not compared
    pair by pair: there, each fingerprint names every value within half of
    ``max_bits`` of itself, and those that name the same value are linked.
    That is exact too and needs no pairs.
    """
    if segments <= max_bits or max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2, with more segments than that")
    length = ceil(segments / max_bits) - 1
    keyed = prints.select("node", "fingerprint", F.inline(F.array(*(
        F.struct(F.lit(i).alias("start"), _chain_key(F.col("fingerprint"), i, length, segments).alias("key"))
        for i in range(segments)))))
    shared = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = saved(keyed.join(shared, ["start", "key"]))
    near = (
        rows.where(F.col("n") <= compared_together).select("start", "key", "node", "fingerprint")
        .repartition("start", "key").sortWithinPartitions("start", "key")
        .mapInArrow(lambda batches: _ring_links(batches, max_bits, segments), "a long, b long")
    )
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)))
    crowded = rows.where(F.col("n") > compared_together).select("node", "fingerprint").distinct()
    between = (
        crowded.select("node", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("value"))
        .groupBy("value").agg(F.collect_list("node").alias("nodes"))  # 65 at most
        .where("size(nodes) > 1")
    )
    if max_bits == 1:  # then two values within one bit must be each other's neighbours themselves
        between = between.join(crowded.select(F.col("fingerprint").alias("value"), F.col("node").alias("centre")), "value") \
            .withColumn("nodes", F.concat(F.array("centre"), "nodes"))
    return near.unionByName(between.select(F.col("nodes")[0].alias("a"), F.explode("nodes").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    Two texts are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id (BIGINT) reachable over links,
    the row's own included.  Equal texts, null and empty texts and repeated
    rows are linked like any others.  A row without an id gets the group of
    its fingerprint, or null if no row with an id has it.
    """
    prints = saved(docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    # One id may stand for several rows and so for several fingerprints; their groups are then one.
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint as 16 hex digits and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that of the smallest id.

    Rows without an id stay, since nothing tells them apart; of several rows
    with the smallest id one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))
