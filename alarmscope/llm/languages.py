"""Languages of words and texts by a linear-chain conditional random field.

Each word is scored for every language by its letter pairs and triples (those
at its edges are the affixes) and by itself as a lexicon entry; transitions say
how readily the language changes from one word to the next.  Forward-backward
gives each word's probabilities given the whole text, so a borrowed word in a
sentence is told from a switch of language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.chains import Chains, forward_backward
from alarmscope.llm.tables import read_corpus_table, spare_name
from alarmscope.llm.words import WHITESPACE, Words, parts, split_words, word_hashes

PAIRS, TRIPLES, LEXICON = 1 << 16, 1 << 16, 1 << 16
# Training texts drawn for each language; accuracy hardly changes beyond that.
TEXTS_PER_LANGUAGE = 120
SEQUENCE = 64
STEPS = 60
UNKNOWN = "und"
PLAIN = 0.9  # mean probability from which a text says more about its language than its label


@dataclass(frozen=True)
class Tagger:
    """Learned weights: ``weights[:, k]`` of all features and ``transitions[j, k]``, as logarithms."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight rows of the pair and the triple that end at each byte, and of each word."""
    data = np.where(WHITESPACE[words.data] > 0, words.data, 0).astype(np.int32)
    pair, triple = np.zeros(len(data), np.int32), np.zeros(len(data), np.int32)
    pair[1:] = data[:-1] << 8 | data[1:]
    triple[2:] = (data[:-2] * 40503 + data[1:-1] * 9973 + data[2:] * 257) % TRIPLES
    return pair, triple + PAIRS, (word_hashes(words) >> np.uint64(48)).astype(np.int64) + (PAIRS + TRIPLES)


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Summed feature weights of each word for each language."""
    pair, triple, lexicon = _features(words)
    out = np.empty((len(words.start), weights.shape[1]), np.float32)
    total = np.zeros(len(words.data) + 1)
    for k in range(weights.shape[1]):
        column = np.ascontiguousarray(weights[:, k])
        np.cumsum(column[pair], out=total[1:])
        out[:, k] = total[words.end + 1] - total[words.start]
        np.cumsum(column[triple], out=total[1:])
        out[:, k] += total[words.end + 1] - total[words.start + 1]
        out[:, k] += column[lexicon]
    return out


def _likely(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray, moves: bool = False) -> Chains:
    """Each word's label probabilities given the whole text."""
    emit = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return forward_backward(emit, first, np.exp(transitions), moves=moves)


def train(texts: list[str], labels: list[str], seed: int = 1) -> Tagger:
    """Fit a tagger to texts of one language each.

    The texts are cut into stretches of a few words to a few dozen, shuffled
    and strung together, so that the transitions learn from language changes.
    """
    languages = sorted(set(labels))
    words = split_words(pa.array(texts, pa.string()))
    if not languages or not len(words.start):
        return Tagger([], np.zeros((PAIRS + TRIPLES + LEXICON, 0), np.float32), np.zeros((0, 0)))
    label = np.repeat([languages.index(x) for x in labels], np.diff(words.first))
    dice = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([np.cumsum(dice.integers(3, 40, len(label) // 3 + 1)), words.first]))
    stretches = np.split(np.arange(len(label)), cuts[(cuts > 0) & (cuts < len(label))])
    order = np.concatenate([stretches[i] for i in dice.permutation(len(stretches))])
    gold, first = label[order], np.append(np.arange(0, len(order), SEQUENCE), len(order))

    # Different words are scored once; a word stands for all places where it occurs.
    _, sample, word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    known = Words(words.data, words.start[sample], words.end[sample], np.array([0, len(sample)]))
    pair, triple, lexicon = _features(words)
    lexicon = lexicon[sample]
    spans = [(pair, known.start, known.end + 1), (triple, known.start + 1, known.end + 1)]
    rows, of = [lexicon], [np.arange(len(sample))]
    for index, start, end in spans:
        size = end - start
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        rows.append(index[at])
        of.append(np.repeat(np.arange(len(sample)), size))
    rows, of = np.concatenate(rows), np.concatenate(of)

    n = len(languages)
    weights, transitions = np.zeros((PAIRS + TRIPLES + LEXICON, n), np.float32), np.zeros((n, n))
    weights_seen, transitions_seen = np.full(weights.shape, 1e-8), np.full((n, n), 1e-8)
    target = np.zeros((len(order), n))
    target[np.arange(len(order)), gold] = 1
    inside = np.ones(len(order), bool)
    inside[first[:-1]] = False
    counted = np.zeros((n, n))
    np.add.at(counted, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
    for _ in range(STEPS):  # gradient ascent on the likelihood with AdaGrad's step sizes
        by_word = np.stack([np.bincount(of, weights[rows, k], len(sample)) for k in range(n)], axis=1)
        likely, moved, _ = _likely(by_word[word[order]], first, transitions, moves=True)
        missing = target - likely
        for k in range(n):
            wanted = np.bincount(word[order], missing[:, k], len(sample))
            slope = np.bincount(rows, wanted[of], len(weights)) - 0.01 * weights[:, k]
            weights_seen[:, k] += slope ** 2
            weights[:, k] += 0.1 * slope / np.sqrt(weights_seen[:, k])
        slope = counted - moved
        transitions_seen += slope ** 2
        transitions += 0.2 * slope / np.sqrt(transitions_seen)
    return Tagger(languages, weights, transitions)


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             per_language: int = TEXTS_PER_LANGUAGE) -> Tagger:
    """Fit a tagger to about ``per_language`` texts of each language, drawn by a hash of their id.

    Rows without a language or text are left out.  Only the drawn texts reach
    the driver, so its share does not grow with the table.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not counts:
        return train([], [])
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col(lang_col) == language, min(1.0, per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("languages")), F.lit(1 << 30)) / (1 << 30)
    drawn = sorted((r[0], r[1]) for r in usable.where(draw < share).select(lang_col, text_col).collect())
    return train([text for _, text in drawn], [language for language, _ in drawn])


def text_language(text: Column, tagger: Tagger) -> Column:
    """``lang, score``: the language with the highest mean probability over a text's words, and that mean.

    A null text or one without any letter is ``und`` with score 0.
    """
    model = SparkSession.getActiveSession().sparkContext.broadcast(tagger)  # of a fixed size

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for a, b in parts(texts):
            words = split_words(texts[a:b])
            likely = _likely(_scores(words, model.value.weights), words.first, model.value.transitions).likely
            total = np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0, dtype=np.float64)])
            mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)[:, None]
            names += [model.value.languages[i] for i in mean.argmax(axis=1)]
            scores += np.clip(mean.max(axis=1), 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not tagger.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), language(text)).otherwise(nothing)


def language_spans(text: Column, tagger: Tagger) -> Column:
    """Stretches of one language in a code-switched text: ``array<struct<lang, first, last>>`` by word number."""
    model = SparkSession.getActiveSession().sparkContext.broadcast(tagger)

    @F.arrow_udf("array<struct<lang: string, first: int, last: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for a, b in parts(texts):
            words = split_words(texts[a:b])
            likely = _likely(_scores(words, model.value.weights), words.first, model.value.transitions).likely
            best = likely.argmax(axis=1)
            for i, j in zip(words.first[:-1], words.first[1:]):
                edges = [0, *(np.flatnonzero(np.diff(best[i:j])) + 1).tolist(), int(j - i)]
                rows.append([{"lang": model.value.languages[best[i + x]], "first": x, "last": y - 1}
                             for x, y in zip(edges[:-1], edges[1:]) if y > x])
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int32()), ("last", pa.int32())])))

    return spans(text)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them by id never serve for learning."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tagger = train_on(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), text_language(F.col("text"), tagger).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` whose text holds a letter, each with the ``lang`` it is written in.

    Languages are learned from ``labelled``; if it names none, ``lang`` stays as it
    is.  A ``lang`` already given only gives way to one that the text shows plainly.
    """
    tagger = train_on(labelled)
    texts = docs.where(F.col("text").rlike(r"\p{L}"))
    if not tagger.languages:
        return texts
    found = spare_name(docs, "found")
    lang = F.when(F.col("lang").isNull() | (F.col(f"{found}.score") >= PLAIN), F.col(f"{found}.lang")).otherwise(F.col("lang"))
    return texts.withColumn(found, text_language(F.col("text"), tagger)).withColumn("lang", lang).drop(found)
