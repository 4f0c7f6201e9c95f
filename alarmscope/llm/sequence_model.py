"""Text likelihoods under a hidden Markov language model trained on the corpus.

Every word of the corpus has its own emission probability in every latent
state.  The corpus is cut into blocks of texts, and a Baum-Welch round goes from
blocks to words and back: each block counts how often its words stood in which
state, the counts of all blocks are summed by word, and every block gets the
sums of its own words for the next round.  So no process ever holds the whole
vocabulary.  Words travel once; from then on their places in sorted lists stand
for them.  The scaled forward recursion gives the exact probability of a text.

A state's emissions are held as lifts: how much likelier the state makes a word
than its count alone does.  Each word counts once more than it was seen, shared
out among the states as all tokens are; a word never seen has a lift of 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.chains import forward_backward
from alarmscope.llm.packed import bucket_edges, buckets_for, packed, unpacked
from alarmscope.llm.tables import Rounds, read_corpus_table
from alarmscope.llm.words import parts, split_words, word_hashes

STATES = 8
BLOCK_BYTES = 30_000_000  # of text at most; larger blocks repeat fewer words
WORD_BUCKET_BYTES = 64_000_000  # of text for each bucket of words; what a block tells a smaller one packs badly
STRETCH_TOKENS = 128  # that are learned from at a time; likelihoods are of whole texts
SLICE_TOKENS = 1 << 17  # of a block that are in work at a time; only memory depends on it
START_TEXTS = 1000  # texts that the first guess of the states is drawn from
START_ROUNDS = 12
SETTLED = 0.002  # Baum-Welch ends once a round adds less to the mean log10 probability of a token
END = np.uint64(0)

# Sums that belong to no word: transitions from each state, first states, all tokens, log10 likelihood.
_STARTS, _TOTALS, _REST = STATES, STATES + 1, STATES + 2
_SHARE = 65535  # the square roots of states' shares are told as whole numbers up to this
_NO_WORD = -1  # bucket of those sums
_MESSAGE = "block long, bucket int, words binary, places binary, seen binary, shares binary, known long, others binary"


@dataclass(frozen=True)
class LanguageModel:
    """Sizes of the training corpus, how states follow each other and how many tokens each has."""

    tokens: int
    distinct: int
    move: np.ndarray
    start: np.ndarray
    share: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where texts begin."""
    hashes, sizes = [], []
    for a, b in parts(texts):
        words = split_words(texts[a:b])
        hashes.append(np.insert(word_hashes(words), words.first[1:], END))
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate(hashes), np.concatenate([[0], *sizes]).cumsum()


def _places(order: np.ndarray) -> np.ndarray:
    """Where each item of a list stands once the list is in this ``order``."""
    places = np.empty(len(order), np.uint32)
    places[order] = np.arange(len(order), dtype=np.uint32)
    return places


def _steps(numbers: np.ndarray) -> bytes:
    """Mostly rising numbers, packed as the steps between them."""
    return packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def _from_steps(data: bytes, kind: type) -> np.ndarray:
    """The numbers of :func:`_steps`."""
    return np.cumsum(unpacked(data, kind), dtype=kind)


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the rows ``text, learn, own``: ``own`` as a list, all else packed.

    Tokens are places in the list of the block's different words, the most
    frequent first, as small numbers pack best; a null text is empty.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = batch["text"].nbytes
            for a, b in parts(batch["text"], size // max(1, -(-size // BLOCK_BYTES)) + 1):  # alike, as small blocks repeat the most words
                if a == b:
                    continue
                hashes, first = _tokens(batch["text"][a:b])
                words, codes, n = np.unique(hashes, return_inverse=True, return_counts=True)
                order = np.argsort(-n, kind="stable")
                cells = (np.diff(first).tobytes(), batch["learn"][a:b].to_numpy(zero_copy_only=False).tobytes(), packed(_places(order)[codes]), _steps(words[order]))
                own = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch["own"][a:b])
                yield pa.RecordBatch.from_arrays([pa.array([number]), own, *(pa.array([x], pa.binary()) for x in cells)],
                                                 ["block", "own", "sizes", "learn", "codes", "words"])
                number += 1

    own = docs.schema["own"].dataType.simpleString()
    return docs.mapInArrow(blocks, f"block long, own array<{own}>, sizes binary, learn binary, codes binary, words binary")


def _words_and_codes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The sorted words of a block and its tokens as places among them."""
    words = _from_steps(row["words"], np.uint64)
    order = np.argsort(words)
    return words[order], _places(order)[unpacked(row["codes"], np.uint32)]


def _slices(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of texts of similar length, of about ``SLICE_TOKENS`` each."""
    order = np.argsort(sizes, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // SLICE_TOKENS)) + 1)


def _tokens_of(texts: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all tokens of some texts."""
    begin = np.cumsum(sizes[texts]) - sizes[texts]
    return np.repeat(first[texts] - begin, sizes[texts]) + np.arange(sizes[texts].sum())


def _pass(codes: np.ndarray, lifts: np.ndarray, move: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward and backward over stretches of one length, one a column of ``codes``.

    Returns the chances of each state at each place, the expected transitions
    and the natural logarithm of all likelihoods together.
    """
    emit, ones, log = lifts[codes], np.ones(STATES, np.float32), 0.0
    likely, moves = np.empty_like(emit), np.zeros((STATES, STATES))
    for t in range(len(codes)):
        now = emit[t] * share if t == 0 else np.multiply(likely[t - 1] @ move, emit[t])
        scale = now @ ones
        log += np.log(scale).sum(dtype=np.float64)
        np.divide(now, scale[:, None], out=likely[t])
    back = emit[-1]
    for t in range(len(codes) - 1, 0, -1):
        before = back @ move.T
        ahead = likely[t - 1]
        weight = 1 / np.multiply(ahead, before).dot(ones)[:, None]
        ahead *= weight
        moves += ahead.T @ back
        ahead *= before
        back = np.multiply(before * weight, emit[t - 1])  # any factor will do
    return likely, moves * move, log


def _expected(codes: np.ndarray, sizes: np.ndarray, lifts: np.ndarray, move: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Baum-Welch counts of some texts: of each word, and those that belong to no word.

    The texts, each with its end token, are learned from as one stream that is
    cut into stretches of equal length, so that all take the same steps.
    """
    emitted, others = np.zeros(lifts.shape), np.zeros((_REST + 1, STATES))
    begins = np.zeros(len(codes), bool)
    begins[(np.cumsum(sizes) - sizes)] = True
    move, share = move.astype(np.float32), share.astype(np.float32)
    whole = len(codes) - len(codes) % STRETCH_TOKENS
    for a, b in [*((a, min(a + SLICE_TOKENS, whole)) for a in range(0, whole, SLICE_TOKENS)), (whole, len(codes))]:
        if a == b:
            continue
        length = STRETCH_TOKENS if a < whole else b - a
        own = np.ascontiguousarray(codes[a:b].reshape(-1, length).T)
        likely, moves, log = _pass(own, lifts, move, share)
        for k in range(STATES):
            emitted[:, k] += np.bincount(own.ravel(), likely[:, :, k].ravel(), len(lifts))
        others[:STATES] += moves
        others[_STARTS] += likely[begins[a:b].reshape(-1, length).T].sum(axis=0, dtype=np.float64)
        others[_REST, 0] += log / np.log(10)
    others[_TOTALS] = emitted.sum(axis=0)
    return emitted, others


def _chain(others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions, first states and the states' shares of all tokens; no probability becomes zero."""
    move, start, share = others[:STATES] + 0.1, others[_STARTS] + 0.1, others[_TOTALS] + 1e-9
    return move / move.sum(axis=1, keepdims=True), start / start.sum(), share / share.sum()


def _lifts(seen: np.ndarray, shares: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Lifts of words seen so often, in states by these ``shares`` of them; ``share`` is that of all tokens."""
    n = seen[:, None].astype(np.float32)
    return (1 + n * shares / share.astype(np.float32)) / (1 + n)


def _first_guess(texts: pa.Array, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their lifts, transitions and the states' shares learned from a few texts, each starting out in a state of its own choice."""
    hashes, first = _tokens(texts)
    words, codes, n = np.unique(hashes, return_inverse=True, return_counts=True)
    belief = np.repeat(np.random.default_rng(seed).dirichlet(np.full(STATES, 0.3), len(texts)), np.diff(first), axis=0)
    emitted = np.stack([np.bincount(codes, belief[:, k], len(words)) for k in range(STATES)], axis=1)
    others = np.ones((_REST + 1, STATES))
    others[:STATES] = len(hashes) * (0.1 / STATES + 0.9 * np.eye(STATES)) / STATES
    others[_TOTALS] = emitted.sum(axis=0)
    for left in range(START_ROUNDS, -1, -1):
        move, start, share = _chain(others)
        lifts = _lifts(n, (emitted / n[:, None]).astype(np.float32), share)
        if left:
            emitted, others = _expected(codes, np.diff(first), lifts, move, share)
    return words, lifts, move, share


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpacked(x, kind) for x in column.to_pylist())])


def _told(shares: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 in two bytes each, small ones the most exactly."""
    return np.rint(np.sqrt(np.minimum(shares, 1)) * _SHARE).astype(np.uint16)


def _by_state(told: np.ndarray) -> bytes:
    """Told shares of some words, packed state by state."""
    return packed(told.T.ravel())


def _heard(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of :func:`_told`, a row for each word."""
    told = [unpacked(x, np.uint16).reshape(STATES, -1).T for x in column.to_pylist()]
    by_word = np.ascontiguousarray(np.concatenate([np.zeros((0, STATES), np.uint16), *told]))  # a word's states are looked up together
    return (by_word.astype(np.float32) / _SHARE) ** 2


def _counts_by_word(block: int, words: np.ndarray, places: list[bytes], seen: np.ndarray, emitted: np.ndarray, others: np.ndarray, buckets: int) -> pa.Table:
    """What a block tells the buckets of its words, which know the words by their ``places`` once they have answered."""
    edges = bucket_edges(words, buckets)
    filled = np.flatnonzero(np.diff(edges))
    shares, none = _told(emitted / np.maximum(seen, 1)[:, None]), [b""] * len(filled)
    cut = lambda x, pack: [*(pack(x[edges[b]: edges[b + 1]]) for b in filled), b""]
    return pa.table([pa.array(np.full(len(filled) + 1, block)), pa.array([*filled, _NO_WORD], pa.int32()), [*none, b""] if places else cut(words, _steps), [*(places or none), b""],
                     cut(seen.astype(np.uint32), packed), cut(shares, _by_state), pa.array([0] * (len(filled) + 1)), [*none, others.tobytes()]],
                    names=["block", "bucket", "words", "places", "seen", "shares", "known", "others"])


def _summed_by_word(bucket: pa.Table) -> pa.Table:
    """Answers each block of a bucket with the sums over all blocks; without a word, the sums themselves."""
    if bucket.column("bucket")[0].as_py() == _NO_WORD:
        total = np.frombuffer(b"".join(bucket.column("others").to_pylist())).reshape(-1, (_REST + 1) * STATES).sum(axis=0)
        return bucket.slice(0, 1).set_column(7, "others", pa.array([total.tobytes()], pa.binary()))
    places = bucket.column("places").to_pylist()
    if any(places):
        answers = [_from_steps(x, np.uint32) for x in places]
        at = np.concatenate(answers)
    else:
        words = [_from_steps(x, np.uint64) for x in bucket.column("words").to_pylist()]
        at = np.unique(np.concatenate(words), return_inverse=True)[1].astype(np.uint32)
        answers = np.split(at, np.cumsum([*map(len, words)])[:-1])
        places = [_steps(x) for x in answers]
    seen = _numbers(bucket.column("seen"), np.uint32).astype(np.float64)
    shares, n = _heard(bucket.column("shares")), np.bincount(at, seen)
    summed = np.stack([np.bincount(at, seen * shares[:, k]) for k in range(STATES)], axis=1)
    shares = _told(summed / np.maximum(n, 1)[:, None])
    known = [np.count_nonzero(n), *[0] * (len(answers) - 1)]  # different words learned from, told to one block only
    return pa.table([bucket.column("block"), bucket.column("bucket"), pa.array([b""] * len(answers), pa.binary()), pa.array(places, pa.binary()),
                     pa.array([packed(n[x].astype(np.int64)) for x in answers], pa.binary()),
                     pa.array([_by_state(shares[x]) for x in answers], pa.binary()), pa.array(known), bucket.column("others")], names=bucket.column_names)


def _answered(sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """How often each word of a block was seen in all, and in which states."""
    sums = sums.sort_by("bucket")
    return _numbers(sums.column("seen"), np.int64), _heard(sums.column("shares"))


def train(blocks: DataFrame, first_texts: list[str], buckets: int, folder: Rounds, rounds: int | None = None) -> tuple[LanguageModel, DataFrame]:
    """Train on the texts of ``blocks`` that are marked for it; returns the model and, for each block, the sums of its words.

    Only the first guess of the states comes from the few ``first_texts``; every
    Baum-Welch round covers all texts.  They go on until the likelihood has
    settled, or for a given number of ``rounds``.
    """
    known, known_lifts, move, share = _first_guess(pa.array(first_texts or [""], pa.string()))
    sums, before, done = blocks.sparkSession.createDataFrame([], _MESSAGE), -np.inf, 0
    while True:

        def expected(block: pa.Table, sums: pa.Table) -> pa.Table:
            row = block.to_pylist()[0]
            (words, codes), sizes = _words_and_codes(row), np.frombuffer(row["sizes"], np.int64)
            if not sums.num_rows:
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                lifts = np.where((known[at] == words)[:, None], known_lifts[at], np.float32(1))
            else:
                lifts = _lifts(*_answered(sums), share)
            learn = np.frombuffer(row["learn"], bool)
            codes = codes[np.repeat(learn, sizes)]
            emitted, others = _expected(codes, sizes[learn], lifts, move, share)
            places = sums.sort_by("bucket").column("places").to_pylist()
            return _counts_by_word(row["block"], words, places, np.bincount(codes, minlength=len(words)), emitted, others, buckets)

        told = blocks.drop("own").groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(expected, _MESSAGE)
        sums = folder.keep(told.groupBy("bucket").applyInArrow(_summed_by_word, _MESSAGE))
        row = sums.where(F.col("bucket") == _NO_WORD).select("others").first()
        others = np.frombuffer(row[0]).reshape(-1, STATES) if row else np.zeros((_REST + 1, STATES))
        sums, tokens, done = sums.where(F.col("bucket") != _NO_WORD), round(others[_TOTALS].sum()), done + 1
        move, start, share = _chain(others)
        now = others[_REST, 0] / max(1, tokens)
        if not tokens or (now - before < SETTLED if rounds is None else done == rounds):
            break
        before = now
    distinct = sums.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    return LanguageModel(tokens, distinct, move, start, share), sums


@dataclass(frozen=True)
class Trained:
    """A model with the texts that it was made from and what each of their words contributes."""

    model: LanguageModel
    blocks: DataFrame
    sums: DataFrame

    def emissions(self) -> DataFrame:
        """``word, n, lift`` of all words learned: how often each was seen and how much likelier each state makes it."""
        share = self.model.share

        def rows(block: pa.Table, sums: pa.Table) -> pa.Table:
            n, shares = _answered(sums)
            words, lifts = np.sort(_from_steps(block.column("words")[0].as_py(), np.uint64)).view(np.int64), _lifts(n, shares, share)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(lifts[n > 0].ravel()), STATES).cast(pa.list_(pa.float32()))
            return pa.table([words[n > 0], n[n > 0], lists], names=["word", "n", "lift"])

        return self.blocks.select("block", "words").groupBy("block").cogroup(self.sums.groupBy("block")) \
            .applyInArrow(rows, "word long, n long, lift array<float>").dropDuplicates(["word"])

    def scores(self) -> DataFrame:
        """``own, n_tokens, n_known, base_score, score`` of every text."""
        model = self.model
        each = float(np.log10(model.tokens + model.distinct + 1))

        def scores(block: pa.Table, sums: pa.Table) -> pa.Table:
            row = block.drop_columns("own").to_pylist()[0]
            (_, codes), sizes = _words_and_codes(row), np.frombuffer(row["sizes"], np.int64)
            n, shares = _answered(sums)
            lifts, first, chance = _lifts(n, shares, model.share).astype(np.float64), np.cumsum(sizes) - sizes, np.empty(len(sizes))
            for texts in _slices(sizes):
                own = codes[_tokens_of(texts, first, sizes)]
                chance[texts] = forward_backward(lifts[own], np.cumsum([0, *sizes[texts]]), model.move, model.start, backward=False).log_sum
            base = np.add.reduceat(np.log10(n + 1)[codes], first) - sizes * each
            known = np.add.reduceat((n > 0).astype(np.int64)[codes], first)
            return pa.table([block.column("own").combine_chunks().flatten(), sizes, known, base, base + chance / np.log(10)],
                            names=["own", "n_tokens", "n_known", "base_score", "score"])

        own = self.blocks.schema["own"].dataType.elementType.simpleString()
        return self.blocks.groupBy("block").cogroup(self.sums.groupBy("block")) \
            .applyInArrow(scores, f"own {own}, n_tokens long, n_known long, base_score double, score double")


def trained(docs: DataFrame, learn: Column, text_col: str = "text", keep: tuple[str, ...] = (), rounds: int | None = None) -> Trained:
    """A model of the rows that ``learn`` holds for, ready to score all rows of ``docs``, which ``own`` then tells apart.

    ``own`` holds the columns ``keep`` under their numbers, so that their names cannot clash.
    """
    spark = docs.sparkSession
    bytes_of, rows = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.count(F.lit(1))).first()
    draw = F.pmod(F.xxhash64(F.col(text_col), F.lit("states")), F.lit(1 << 30)) / (1 << 30)
    few = docs.where(learn & F.col(text_col).isNotNull() & (draw < START_TEXTS / max(1, rows))).select(text_col).distinct()
    own = F.struct(F.lit(0).alias("row"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)))
    with Rounds(spark, "text_blocks") as texts, Rounds(spark, "word_sums") as folder:
        blocks = texts.keep_dealt(_in_blocks(docs.select(F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), own.alias("own"))),
                                  "block", max(buckets_for(bytes_of), int(spark.conf.get("spark.sql.shuffle.partitions"))))
        model, sums = train(blocks, sorted(r[0] for r in few.collect()), buckets_for(bytes_of, WORD_BUCKET_BYTES), folder, rounds)
    return Trained(model, blocks, sums)


def text_likelihood(docs: DataFrame, learn: Column, text_col: str = "text", rounds: int | None = None) -> DataFrame:
    """Every row of ``docs`` without its text, scored by a model of the rows that ``learn`` holds for.

    Adds ``n_tokens`` (words and an end), ``n_known`` (of them seen in
    training), ``train_tokens``, ``base_score`` and ``score``, in place of columns
    of these names.  ``score`` is log10 of a text's probability under the model
    and ``base_score`` under single-word counts with one added to each.  A null
    text is an empty one, which is an end token alone; repeated rows count each
    time.  Texts of any length are scored as a whole.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    keep = tuple(c for c in docs.columns if c != text_col and c not in added)
    model = trained(docs, learn, text_col, keep, rounds)
    return model.scores().withColumn("train_tokens", F.lit(model.model.tokens).cast("long")) \
        .select(*(F.col(f"own.c{i}").alias(c) for i, c in enumerate(keep)), *added)


def likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model that has not seen a seventh of them by id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return text_likelihood(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
