"""Byte-level BPE encoding and decoding on a sentencepiece engine.

The merge ranks of a byte-level vocabulary are written out as a
sentencepiece BPE model: each byte becomes one printable character, each
vocabulary entry a piece whose score is its negative rank, and the text
passes unnormalised.  Sentencepiece then joins the pair of the best rank
first, which is what the vocabulary was made for.  Texts are cut into
pre-tokens by the vocabulary's split pattern and each is encoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table

# The split pattern that belongs to the public .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_STRETCHES = 400_000
TEXTS_AT_ONCE = 200

# Byte b is written as the character U+0100 + b: all are letters, none is white space.
_BYTE_CHARS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Vocabulary entries in rank order from a file of ``base64 rank`` lines."""
    lines = [r.value.split() for r in spark.read.text(path).collect()] if "://" in path else \
        [line.decode().split() for line in open(path, "rb")]
    ranked = sorted((int(rank), base64.b64decode(entry)) for entry, rank in (x for x in lines if x))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [entry for _, entry in ranked]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: text or message, integer, or 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def byte_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_CHARS)


def sentencepiece_model(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks of ``entries``."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, byte_chars(e).encode()) + _field(2, float(-rank)) + _field(3, normal))
              for rank, e in enumerate(entries)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(2, _field(3, bpe))
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + identity


class _Encoder:
    """Text to ids.

    No pre-token holds a space that follows a character other than white
    space, except as its first character.  So texts are cut before such
    spaces, and the ids of each stretch between them (mostly one word) are
    remembered.
    """

    def __init__(self, entries: list[bytes], pattern: str):
        import regex
        import sentencepiece

        self.pre_tokens = regex.compile(pattern).findall
        self.cut = re.compile(r"(?<=\S) ").split
        self.engine = sentencepiece.SentencePieceProcessor()
        self.engine.LoadFromSerializedProto(sentencepiece_model(entries))
        self.whole = {e: (rank,) for rank, e in enumerate(entries)}
        self.known: dict[str, tuple[int, ...]] = {}

    def learn(self, stretches: list[str]) -> None:
        """Add the ids of stretches, each taken with the space before it."""
        tokens = [self.pre_tokens(" " + x) for x in stretches]
        raw = {t: t.encode() for t in set(chain.from_iterable(tokens))}
        # An entry that is a pre-token by itself is taken whole, whatever its merges.
        ids = {t: self.whole[r] for t, r in raw.items() if r in self.whole}
        rest = [t for t in raw if t not in ids]
        ids.update(zip(rest, self.engine.encode([byte_chars(raw[t]) for t in rest], num_threads=1)))
        self.known.update((x, tuple(chain.from_iterable(map(ids.__getitem__, ts)))) for x, ts in zip(stretches, tokens))

    def first(self, stretch: str) -> list[int]:
        """Ids of the stretch that opens a text and so has no space before it."""
        out: list[int] = []
        for t in self.pre_tokens(stretch):
            out += self.whole.get(t.encode()) or self.engine.encode(byte_chars(t.encode()))
        return out

    def __call__(self, texts: list[str | None]) -> list[list[int]]:
        if len(self.known) > CACHED_STRETCHES:
            self.known = {}
        cuts = [self.cut(t or "") for t in texts]
        self.learn(list({x for c in cuts for x in c[1:]} - self.known.keys()))
        return [[*self.first(c[0]), *chain.from_iterable(map(self.known.__getitem__, c[1:]))] for c in cuts]


_encoders: dict[bytes, _Encoder] = {}


def encode(text: Column, entries: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``; a null or empty text has none."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(entries)  # as large as the vocabulary file
    key = hashlib.sha256(repr((entries, pattern)).encode()).digest()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = _Encoder(shared.value, pattern)
        done = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows = _encoders[key](texts[at: at + TEXTS_AT_ONCE].to_pylist())
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            values = np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])
            done.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    return ids.asNondeterministic()(text)  # else Spark would encode again for each use of the column


def decode(ids: Column, entries: list[bytes]) -> Column:
    """The bytes that a column of token ids stands for; null or no ids give no bytes."""
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(entries)

    @F.arrow_udf("binary")
    def text(rows: pa.Array) -> pa.Array:
        rows = rows.fill_null([]) if rows.null_count else rows
        pieces = pa.array(shared.value, pa.binary()).take(rows.flatten())
        at = np.frombuffer(pieces.buffers()[1], np.int32)[: len(pieces) + 1] if len(pieces) else np.zeros(1, np.int32)
        offsets = np.asarray(rows.offsets)
        return pa.Array.from_buffers(pa.binary(), len(rows), [
            None, pa.py_buffer(np.ascontiguousarray(at[offsets - offsets[0]])), pieces.buffers()[2] or pa.py_buffer(b"")])

    return text(ids)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` of every row of ``docs``.

    Repeated rows are encoded each by itself; columns other than the two named
    are neither read nor returned.
    """
    entries = read_ranks(docs.sparkSession, vocabulary)
    coded = docs.select(F.col(id_col), encode(F.col(text_col), entries).alias("ids"))
    return coded.select(id_col, "ids", decode(F.col("ids"), entries).alias("decoded"))


def token_digests(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Per document the token count and digests of its ids and of the decoded bytes.

    The digests let two tokeniser releases be compared without keeping the ids.
    """
    docs = read_corpus_table(spark, tables_dir, "documents") if docs is None else docs
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
