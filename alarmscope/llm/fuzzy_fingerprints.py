"""Fingerprints that stay alike when a part of a text is replaced.

Context-triggered piecewise hashing: a rolling hash over the last seven bytes
decides where a chunk ends, so an edit moves only the chunk ends near it.  Each
chunk leaves one character, and two texts are compared by the edit distance of
their signatures.  Longer texts get larger blocks; a fingerprint holds the
signatures of two neighbouring block sizes, so texts of somewhat different
length still have one in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table, saved
from alarmscope.llm.words import mixed, running_hashes

WINDOW = 7
SMALLEST_BLOCK = 2  # as a power of two, like all block sizes here
SIGNATURE = 64
LONGEST = 4 * SIGNATURE  # letters; only very repetitive texts come to as many, and their last letter covers all that is left
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
BYTES_AT_ONCE = 4_000_000


def fingerprints(texts: list[bytes]) -> list[str]:
    """``block:signature:signature at twice the block`` of each text; equal texts give equal ones."""
    out: list[str] = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BYTES_AT_ONCE:
            out += _fingerprints(group)
            group, size = [], 0
    return out + _fingerprints(group)


def _fingerprints(texts: list[bytes]) -> list[str]:
    gap = b"\0" * WINDOW
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    rolling = np.zeros(len(data), np.uint32)
    for back in range(WINDOW):
        rolling[WINDOW:] += data[WINDOW - back: len(data) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(16)
    # A chunk of blocks of size 2**k ends where the k lowest bits are set.
    ends = np.bitwise_count(rolling & ~(rolling + np.uint32(1)))
    totals, down = running_hashes(data)

    def signature(level: np.ndarray, first: int, block: int) -> str:
        cut = np.concatenate([[0], np.flatnonzero(level >= block) + 1, [len(level)]]) + first
        if cut[-1] == cut[-2]:
            cut = cut[:-1]
        if len(cut) > LONGEST + 1:
            cut = np.append(cut[:LONGEST], cut[-1])
        chunk = mixed((totals[cut[1:]] - totals[cut[:-1]]) * down[cut[:-1]])
        return LETTERS[(chunk >> np.uint64(58)).astype(np.int64)].tobytes().decode()

    out, at = [], WINDOW
    for text in texts:
        level = ends[at: at + len(text)]
        block = max(SMALLEST_BLOCK, (max(len(text), 1) - 1).bit_length() - SIGNATURE.bit_length() + 1)
        while block > SMALLEST_BLOCK and np.count_nonzero(level >= block) < SIGNATURE // 2:
            block -= 1
        out.append(f"{1 << block}:{signature(level, at, block)}:{signature(level, at, block + 1)}")
        at += len(text) + WINDOW
    return out


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: one less the share of signature letters to edit, at the best block size both have."""
    part = lambda x, i: F.split_part(x, F.lit(":"), F.lit(i))
    block = lambda x: part(x, 1).cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(a == b, 1.0)
        .when(block(a) == block(b), F.greatest(alike(part(a, 2), part(b, 2)), alike(part(a, 3), part(b, 3))))
        .when(block(a) == 2 * block(b), alike(part(a, 2), part(b, 3)))
        .when(block(b) == 2 * block(a), alike(part(a, 3), part(b, 2)))
        .otherwise(0.0)
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def one(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints([t or b"" for t in texts.cast(pa.binary()).to_pylist()]))

    return one(text)


def _spliced(text: str, following: str) -> bytes:
    """``text`` with its last third replaced by the beginning of the following text."""
    third = len(text) // 3
    return (text[: len(text) - third] + following[:third]).encode()


_ROW = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "next_fingerprint string, head boolean, tail boolean, text string")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; the first and last row keep their text for their neighbours."""
    schema = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in (
        "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")),
        ("head", pa.bool_()), ("tail", pa.bool_()), ("text", pa.string())])
    held: tuple | None = None
    head = True

    def rows(ids, texts, prints, last: bool) -> pa.RecordBatch:
        nonlocal head
        n = len(ids) - (not last)
        edited = [_spliced(a, b) for a, b in zip(texts[:n], texts[1:])]
        edited_prints, digests = fingerprints(edited), [hashlib.sha256(e).hexdigest() for e in edited]
        none = [None] * (n - len(edited))
        heads, tails = [head, *[False] * (n - 1)][:n], [*[False] * (n - 1), last][-n:]
        head = head and not n
        kept = [t if h or e else None for t, h, e in zip(texts, heads, tails)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((
            ids[:n], [len(t) for t in texts[:n]], digests + none, prints[:n], edited_prints + none,
            [*prints[1: len(edited) + 1], *none], heads, tails, kept), schema)], schema=schema)

    for batch in batches:
        for at in range(0, len(batch), 1000):
            ids, texts = (c.to_pylist() for c in batch.slice(at, 1000).columns)
            texts = [t or "" for t in texts]
            prints = fingerprints([t.encode() for t in texts])
            if held:
                ids, texts, prints = ([a, *b] for a, b in zip(held, (ids, texts, prints)))
            if len(ids) > 1:
                yield rows(ids, texts, prints, last=False)
            held = ids[-1], texts[-1], prints[-1]
    if held:
        yield rows(*([x] for x in held), last=True)


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How alike each text's fingerprint is to an edited copy's and to an unrelated text's.

    The unrelated text is that of the next row by descending id (after the
    last: the first), and the edited copy has its beginning in place of its
    own last third of characters.  Returns ``id_col, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``, a row for each
    row.  Null texts count as empty, null ids (BIGINT) come last, and rows of
    one id follow each other by text; a single row is its own next one.

    Rows are dealt out by ranges of the id and read in order, so each text
    moves once; only the two texts at the edges of a range move again.
    """
    order = [F.desc("id"), F.desc("text")]
    ranged = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange(F.desc("id")).sortWithinPartitions(*order)
    rows = saved(ranged.mapInArrow(_in_order, _ROW))

    edges = rows.where("head or tail").select("id", "head", "tail")
    along = Window.orderBy(F.desc("id"), F.desc("head"))  # two short rows for each range
    around = Window.orderBy(F.desc("id"), F.desc("head")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = edges.select("id", "tail", F.coalesce(F.lead(F.struct("id")).over(along), F.first(F.struct("id")).over(around)).alias("next"))
    heads = rows.where("head").select(F.struct("id").alias("next"), F.col("text").alias("next_text"), F.col("fingerprint").alias("following"))

    @F.arrow_udf("string")
    def spliced(texts: pa.Array, following: pa.Array) -> pa.Array:
        return pa.array([_spliced(a, b).decode() for a, b in zip(texts.to_pylist(), following.to_pylist())], pa.string())

    tails = (
        rows.where("tail").join(follows.where("tail").withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")))
        .join(heads, "next").withColumn("edited", spliced("text", "next_text"))
        .select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                fingerprint(F.col("edited")).alias("edited_fingerprint"), F.col("following").alias("next_fingerprint"))
    )
    whole = rows.where("not tail").select(*tails.columns).unionByName(tails)
    return whole.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return edit_sensitivity(read_corpus_table(spark, tables_dir, "documents"))
