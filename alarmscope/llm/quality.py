"""A quality score for texts from hashed word n-grams.

Logistic regression over single words and pairs of neighbouring words, hashed
into a fixed number of weights.  It learns online by follow-the-regularised-
leader updates, which give each weight its own step size and keep weights that
carry little at exactly zero.  Scoring is a sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table
from alarmscope.llm.words import mixed, parts, split_words, word_hashes

WEIGHTS = 1 << 18
# Labelled texts drawn for learning.
TEXTS = 3000
PASSES = 6
THRESHOLD = 0.3

# Here a word is a run of letters and digits or a run of signs: "end!!" is two words.
CLASSES = np.full(256, 2, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
CLASSES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all words and word pairs, and where each text's begin (with the end)."""
    words = split_words(texts, CLASSES)
    single = word_hashes(words)
    with np.errstate(over="ignore"):
        pair = mixed(single[1:] - single[:-1])  # the same for all words that repeat the one before
    both = np.empty(2 * len(single), np.uint64)
    both[::2] = single
    both[1::2] = np.append(pair, single[-1:])
    last = words.first[1:][np.diff(words.first) > 0] - 1
    both[2 * last + 1] = single[last]  # a text's last word has no follower and counts twice
    return (both >> np.uint64(64 - WEIGHTS.bit_length() + 1)).astype(np.int64), 2 * words.first


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(texts: list[str], labels: list[int], passes: int = PASSES, alpha: float = 3.0, beta: float = 0.5,
          l1: float = 0.01, l2: float = 0.01, seed: int = 1) -> QualityModel:
    """Fit the model to texts labelled 0 or 1, one update a text.

    A feature's value is the square root of its count, and each text's values
    are scaled to length one, so long texts weigh no more than short ones.
    """
    lean, square, bias, bias_square = np.zeros(WEIGHTS), np.zeros(WEIGHTS), 0.0, 0.0
    rows = []
    for a, b in parts(pa.array(texts, pa.string())):
        index, first = _features(pa.array(texts[a:b], pa.string()))
        rows += [np.unique(index[i:j], return_counts=True) for i, j in zip(first[:-1], first[1:])]

    def weight(at):
        z, n = lean[at], square[at]
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    dice = np.random.default_rng(seed)
    for _ in range(passes):
        for row in dice.permutation(len(rows)):
            at, count = rows[row]
            value = np.sqrt(count / max(count.sum(), 1))
            w = weight(at)
            error = _probability(w @ value + bias) - labels[row]
            slope = error * value
            step = (np.sqrt(square[at] + slope ** 2) - np.sqrt(square[at])) / alpha
            lean[at] += slope - step * w
            square[at] += slope ** 2
            bias_square += error ** 2
            bias -= alpha / (beta + np.sqrt(bias_square)) * error
    return QualityModel(weight(np.arange(WEIGHTS)).astype(np.float32), bias)


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", texts: int = TEXTS) -> QualityModel:
    """Fit the model to about ``texts`` labelled documents, drawn by a hash of their id.

    Unlabelled rows and null labels are left out; without any label every text
    scores one half.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, texts / max(usable.count(), 1))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    drawn = usable.where(draw < share).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    texts_only = docs.select(F.col(id_col).alias("_own"), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = texts_only.join(F.broadcast(drawn), F.col("_own") == F.col("_id")).select("_id", "_label", "_text").collect()
    rows = sorted(tuple(r) for r in rows)
    return train([r[2] for r in rows], [r[1] for r in rows])


def quality(text: Column, model: QualityModel) -> Column:
    """The probability of label 1, from the whole text; null and empty texts get the model's base rate."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # of a fixed size

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for a, b in parts(texts):
            index, first = _features(texts[a:b])
            for i, j in zip(first[:-1], first[1:]):
                at, count = np.unique(index[i:j], return_counts=True)
                out.append(shared.value.weights[at] @ np.sqrt(count / max(j - i, 1)) + shared.value.bias)
        return pa.array(_probability(np.array(out, np.float64)))

    return score(text)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them by id never serve for learning."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_on(docs, read_corpus_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
