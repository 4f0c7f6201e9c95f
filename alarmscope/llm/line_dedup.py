"""Removal of lines that many documents share, open to later documents and deletions.

An index remembers which documents hold which line.  Its exact table has one
reference for each line and document, so counts and first holders are right
after any insertion or deletion, and a deleted document gives its lines back
to the next holder.  In front of it stand cuckoo filters, one for each shard
of the line keys: they tell which lines of a new batch are surely new, so that
only the others are looked up in the exact table, and unlike Bloom filters
they can forget a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table, saved, spare_name

SHORTEST = 10  # characters of a line that can be a duplicate
KEYS_IN_SHARD = 250_000
SLOTS = 4
FULLEST = 0.8
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"


def _line_key(line: bytes, shortest: int) -> bytes | None:
    """A 128-bit key of a line without surrounding blanks and with A-Z in lower case; None if too short."""
    from xxhash import xxh3_128_digest

    line = line.strip(BLANKS).lower()
    if len(line) < shortest or not line.isascii() and len(line.decode()) < shortest:
        return None
    return xxh3_128_digest(line)


def line_keys(text: Column, shortest: int = SHORTEST) -> Column:
    """The different line keys of a text, as ``array<binary>``."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        rows = [(t.as_py() or b"").split(b"\n") for t in texts.cast(pa.binary())]
        return pa.array([list({_line_key(line, shortest): 0 for line in r}.keys() - {None}) for r in rows], pa.list_(pa.binary()))

    return keys(text)


def without_lines(text: Column, dropped: Column, shortest: int = SHORTEST) -> Column:
    """``text, n_lines, n_dropped`` after taking out all lines whose key is in ``dropped``."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rest(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, lines, gone = [], [], []
        for text, drop in zip(texts.cast(pa.binary()).to_pylist(), keys):
            rows = (text or b"").split(b"\n")
            left = rows
            if drop.as_py():
                drop = set(drop.as_py())
                left = [r for r in rows if _line_key(r, shortest) not in drop]
            kept.append(b"\n".join(left).decode())
            lines.append(len(rows))
            gone.append(len(rows) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines), pa.array(gone)],
                                          ["text", "n_lines", "n_dropped"])

    return rest(text, dropped)


class CuckooFilter:
    """A set of 64-bit hashes kept as 16-bit marks; may hold what was not added, never lacks what was.

    Each mark stands in one of two buckets, and either leads to the other, so
    marks can move to make room and can be removed.  All methods take arrays.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS)

    @classmethod
    def sized_for(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / SLOTS / FULLEST))))
        return cls(np.zeros(buckets * SLOTS, np.uint16))

    def room(self) -> int:
        return int(self.slots.size * FULLEST) - np.count_nonzero(self.slots)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return marks, (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (marks.astype(np.int64) * 0x5BD1E995 & (len(self.slots) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, at = self._places(hashes)
        return ((self.slots[at] == marks[:, None]) | (self.slots[self._other(marks, at)] == marks[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        marks, at = self._places(hashes)
        dice, rounds = np.random.default_rng(len(hashes)), 0
        while len(marks):
            _, one = np.unique(at, return_index=True)  # one newcomer a bucket and round
            free = self.slots[at[one]] == 0
            full = ~free.any(axis=1)
            slot = np.where(full, dice.integers(0, SLOTS, len(one)), free.argmax(axis=1))
            pushed = self.slots[at[one], slot][full]  # marks that make room go to their other bucket
            self.slots[at[one], slot] = marks[one]
            moved = self._other(pushed, at[one][full])
            marks, at = np.append(np.delete(marks, one), pushed), np.append(np.delete(at, one), moved)
            rounds += 1
            if rounds > 100_000:
                raise RuntimeError("the filter is too full")

    def remove(self, hashes: np.ndarray) -> None:
        """Take one mark out for each hash; all of them must have been added."""
        marks, at = self._places(hashes)
        for _ in range(2):
            wait = np.arange(len(marks))
            while len(wait):
                _, one = np.unique(at[wait], return_index=True)
                rows = wait[one]
                found = self.slots[at[rows]] == marks[rows, None]
                hit = found.any(axis=1)
                self.slots[at[rows[hit]], found.argmax(axis=1)[hit]] = 0
                marks[rows[hit]] = 0  # done
                wait = np.delete(wait, one)
            left = marks > 0
            marks, at = marks[left], at[left]
            at = self._other(marks, at)


def _hashes(keys: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The second half of each 128-bit key; the first half chooses the shard."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[1::2]


def _filters(table: pa.Table) -> list[CuckooFilter]:
    stored = table["filters"][0].as_py() if len(table) else []
    return [CuckooFilter(np.frombuffer(f, np.uint16).copy()) for f in stored]


@dataclass(frozen=True)
class LineIndex:
    """Who holds which line: ``references`` (key, doc_id) and ``filters`` (shard, filters)."""

    references: DataFrame
    filters: DataFrame
    shards: int
    shortest: int = SHORTEST

    @classmethod
    def empty(cls, spark: SparkSession, expected_lines: int, shortest: int = SHORTEST) -> LineIndex:
        """An index with as many shards as ``expected_lines`` different lines need."""
        return cls(spark.createDataFrame([], "key binary, doc_id long"), spark.createDataFrame([], "shard int, filters array<binary>"),
                   max(1, -(-expected_lines // KEYS_IN_SHARD)), shortest)

    def _shard(self) -> Column:
        return F.pmod(F.conv(F.substring(F.hex("key"), 1, 12), 16, 10).cast("long"), F.lit(self.shards)).cast("int").alias("shard")

    def insert(self, references: DataFrame) -> LineIndex:
        """The index with more ``references`` (key, doc_id); those it has already change nothing."""
        keys = references.select("key").distinct().select("key", self._shard())

        def probe(new: pa.Table, old: pa.Table) -> pa.Table:
            filters, hashes = _filters(old), _hashes(new["key"])
            maybe = np.zeros(len(hashes), bool)
            for f in filters:
                maybe |= f.contains(hashes)
            return pa.table({"key": new["key"].filter(pa.array(maybe)).cast(pa.binary())})

        maybe_known = keys.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(probe, "key binary")
        known = self.references.join(maybe_known, "key", "left_semi")  # the only look-up in the exact table
        added = saved(references.join(known, ["key", "doc_id"], "left_anti"))
        fresh = added.select("key").distinct().join(known, "key", "left_anti").select("key", self._shard())

        def grow(new: pa.Table, old: pa.Table) -> pa.Table:
            filters, hashes = _filters(old), _hashes(new["key"])
            if not filters or filters[-1].room() < len(hashes):
                filters.append(CuckooFilter.sized_for(len(hashes)))
            filters[-1].add(hashes)
            return _stored(new, old, filters)

        return self._with(self.references.unionByName(added), fresh, grow)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents of ``doc_ids`` (doc_id); unknown ones change nothing."""
        left = saved(self.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id"))
        gone = self.references.select("key").distinct().join(left, "key", "left_anti").select("key", self._shard())

        def shrink(old_keys: pa.Table, old: pa.Table) -> pa.Table:
            filters, hashes = _filters(old), _hashes(old_keys["key"])
            for f in filters:
                here = f.contains(hashes)
                f.remove(hashes[here])
                hashes = hashes[~here]
            return _stored(old_keys, old, filters)

        return self._with(left, gone, shrink)

    def _with(self, references: DataFrame, keys: DataFrame, change) -> LineIndex:
        changed = keys.groupBy("shard").cogroup(self.filters.groupBy("shard")) \
            .applyInArrow(change, "shard int, filters array<binary>")
        return LineIndex(references, saved(changed), self.shards, self.shortest)

    def repeated(self) -> DataFrame:
        """``key, n_docs, first_doc`` of every line that at least two documents hold."""
        counts = self.references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))
        return counts.where("n_docs > 1")


def _stored(keys: pa.Table, old: pa.Table, filters: list[CuckooFilter]) -> pa.Table:
    shard = (keys if len(keys) else old)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()),
                     "filters": pa.array([[f.slots.tobytes() for f in filters]], pa.list_(pa.binary()))})


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``key, doc_id`` once for each line and document; rows without an id hold no lines."""
    found = docs.where(F.col(id_col).isNotNull()) \
        .select(F.explode(line_keys(F.col(text_col), shortest)).alias("key"), F.col(id_col).cast("long").alias("doc_id"))
    return found.distinct()


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> LineIndex:
    """A new index of all lines of ``docs``."""
    references = saved(line_references(docs, id_col, text_col, shortest))
    return LineIndex.empty(docs.sparkSession, references.count(), shortest).insert(references)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text", counts: bool = True) -> DataFrame:
    """``docs`` with ``text_col`` freed of lines that an earlier document holds.

    With ``counts``, ``n_lines`` and ``n_dropped`` are added, in place of columns
    of these names; without, all columns of ``docs`` stay as they are.

    A line that several indexed documents hold stays, with all its repeats, in
    the one of the smallest id and goes from all others.  Lines of fewer than
    ``index.shortest`` characters always stay.  A null or empty text is one
    empty line.  Rows without an id keep all lines; rows that share an id are
    one document.
    """
    repeated = saved(index.repeated())  # apart from the references, so that Spark can split a very common line's
    elsewhere = index.references.join(repeated, "key").where("doc_id <> first_doc")
    of, dropped, rest = (spare_name(docs, name) for name in ("of", "dropped", "rest"))
    by_doc = elsewhere.groupBy(F.col("doc_id").alias(of)).agg(F.collect_list("key").alias(dropped))
    found = docs.join(by_doc, F.col(id_col) == F.col(of), "left") \
        .withColumn(rest, without_lines(F.col(text_col), F.col(dropped), index.shortest))
    added = ("n_lines", "n_dropped") if counts else ()
    return found.select(*(F.col(f"{rest}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c.lower() not in added),
                        *(f"{rest}.{c}" for c in added))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of lines, how many went as repeats, and a digest of the text that stays."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    rest = drop_repeated_lines(docs, index_documents(docs))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
